"""Sinks: partitioned ranking tables (whole-window replace and keyed upsert),
quarantine tables, topic-record folders and the warehouse namespace."""
