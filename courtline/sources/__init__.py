"""Table readers and landing of raw source files."""
