"""Readers and writers for the tables, the keyed log and the NDJSON archive."""
