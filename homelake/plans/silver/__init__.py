"""Silver layer: cleaned, typed sales and certificates, and table maintenance."""
