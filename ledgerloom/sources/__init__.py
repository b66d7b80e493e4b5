"""Storage I/O for input tables, uploads, streaming feeds and saved results."""
