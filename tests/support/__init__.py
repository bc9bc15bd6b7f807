"""Test data and simple, slow reference implementations for validating the Spark jobs."""
