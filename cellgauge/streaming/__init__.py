"""Structured Streaming jobs: results kept current while records and exports arrive."""
