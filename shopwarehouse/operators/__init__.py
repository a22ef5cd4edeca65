"""Reusable DataFrame operators: row selection per key, skew-safe running
windows, keyed merges into partitioned stores and data checks."""
