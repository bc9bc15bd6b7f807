"""Readers for the input tables, landing folders and ZIP archives."""
