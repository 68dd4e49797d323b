"""Structured Streaming jobs, stateful aggregations, sinks and archive replay."""
