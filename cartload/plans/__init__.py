"""Batch jobs that write tables: loads, merges, history tracking and compaction."""
