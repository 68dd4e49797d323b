"""Batch jobs that take DataFrames and refresh a directory of output tables."""
