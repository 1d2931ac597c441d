"""Table readers and the raw event parser."""
