"""Structured Streaming jobs over daily drop files.

Drops arrive as CSV files in a landing folder, oldest first.  Every job keeps
its progress in a checkpoint folder, so stopping and starting it again
neither loses nor repeats a drop, and a start with no new drops adds nothing.
Jobs run with ``trigger(availableNow=True)``: they process what has arrived,
in bounded micro-batches, and stop; scheduling them daily gives the daily
refresh, running them continuously gives a live warehouse.
"""
