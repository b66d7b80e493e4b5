"""Structured Streaming jobs that incrementally update stored tables.

Each job returns a configured writer: set a trigger and start it, or pass it to `sinks.run_available_now`.
Rows can arrive weeks late and duplicates arbitrarily far apart, so no watermark would be safe. Row-level
state is therefore stored in time-partitioned tables rather than in executor memory.
"""
