"""Jobs: each reads the delivered tables from a folder and returns its result."""
