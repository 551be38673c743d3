"""Batch jobs that take input paths or DataFrames, write their outputs, and return a table and a report."""
