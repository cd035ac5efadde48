"""Continuous loads built on Structured Streaming.

Watermarks are not used, because a migration must not drop late-arriving rows. Every sink is idempotent,
so restarting a query from the same checkpoint neither loses nor duplicates rows.
"""
