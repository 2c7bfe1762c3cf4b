"""Record linkage between sales and certificates, which have no common identifier."""
