"""Readers and writers for tables, sensor folders, JSON sidecar files and the keyed table with upsert support."""
