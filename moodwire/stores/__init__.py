"""Output tables for jobs: atomic batch writes, keyed upserts and a JDBC copy."""
