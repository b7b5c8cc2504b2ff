"""Structured Streaming jobs that incrementally update tables from files, links and fetches."""
