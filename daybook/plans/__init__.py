"""Batch jobs that fetch, load, merge, repair and export data, and record their outcomes."""
