"""Jobs and queries: ingest, marts, audits, schedule history and sketches."""
