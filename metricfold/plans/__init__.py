"""End-to-end jobs over whole tables: server ingest, lookups, snapshots and agent reports."""
