"""Batch jobs that connect operators to their sources and sinks."""
