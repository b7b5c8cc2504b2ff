"""Readers and writers for the three text formats, crawl tables and published tables."""
