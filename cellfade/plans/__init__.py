"""End-to-end batch jobs: ingest, report, refresh, incremental update, replay and compaction."""
