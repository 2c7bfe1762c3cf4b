"""The nine business analyses on prices and energy classes."""
