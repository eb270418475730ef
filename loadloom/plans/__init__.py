"""Batch jobs that wire sources, operators and tables together."""
