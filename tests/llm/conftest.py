from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request) -> SparkSession:
    """Run the test twice: with small lookup tables broadcast, and with the join strategy for large ones."""
    return request.getfixturevalue(request.param)
