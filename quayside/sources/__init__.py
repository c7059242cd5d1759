"""Readers: the delivered tables, ZIP archives, delimited lines and listing pages."""
