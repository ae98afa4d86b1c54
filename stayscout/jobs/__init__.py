"""Batch jobs that compose operators, write to the given output paths and report results."""
