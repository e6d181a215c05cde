"""DataFrame operators: documents, deduplication, merges, audits and profiles."""
