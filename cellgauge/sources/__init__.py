"""Readers: stored tables with fixed schemas, and the export-file scanner."""
