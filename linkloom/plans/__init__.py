"""Batch jobs that compose sources, operators and sinks, and write their results to storage."""
