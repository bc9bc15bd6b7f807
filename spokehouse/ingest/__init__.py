"""Batch jobs that load landed archives and CSV files into warehouse tables."""
