"""Structured Streaming versions of the live-feed jobs.

Each ``*_stream`` function takes a streaming DataFrame of feed rows and returns the
transformed stream; each ``start_*`` function starts it against a sink folder with its
own checkpoint, so a stopped query resumes where it left off without losing or
repeating rows.
"""
