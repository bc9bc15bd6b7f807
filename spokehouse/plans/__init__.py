"""Run planning: select the months to load, their source archives and their target tables."""
