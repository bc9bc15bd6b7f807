"""Staged Parquet folders and the warehouse tables that they are loaded into."""
