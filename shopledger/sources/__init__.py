"""Table schemas, readers and request-body parsing."""
