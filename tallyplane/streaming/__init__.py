"""Structured Streaming jobs with exactly-once results across stops and restarts.

Each job takes a streaming DataFrame and a dedicated folder for its checkpoint and results. It
returns a writer, so the caller chooses the trigger and calls ``start()``.
"""
