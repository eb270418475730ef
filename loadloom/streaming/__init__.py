"""Structured Streaming jobs, their sinks, and utilities for replaying stored data through them."""
