"""Structured Streaming jobs that incrementally update stored tables as rows and files arrive.

Each module provides a ``start_...`` function that takes any streaming DataFrame and returns the
running query, plus a job that replays a stored feed through it. No stream uses a watermark, because
corrections can arrive months late and must still be applied.
"""
