"""Topic ingest: envelope parsing, expectations and reset-protected streaming tables."""
