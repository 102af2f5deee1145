"""Batch jobs that process an input, write to the target stores and report the results."""
