"""Structured Streaming jobs: ingest of arriving release lines, first appearance
kept current, new-partner events, rows per release and day, landing-area watch.
State lives in exactly-once batch folders under a shared root."""
