"""Data quality audits for landed files and previously loaded tables."""
