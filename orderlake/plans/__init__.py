"""Batch jobs: each takes paths and run parameters, writes tables and returns a report."""
