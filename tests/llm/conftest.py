"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, as test corpora are small and Python tasks are slow to start."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", 3)
