"""Spark jobs that load, audit and analyse bike-share trips and static transit feeds."""

__version__ = "0.1.0"
