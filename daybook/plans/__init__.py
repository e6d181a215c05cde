"""Jobs composed from the operators: ingest runs, rebuilds and reports."""
