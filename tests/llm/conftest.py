import random

import pytest

from platewise.llm import documents
from tests.support import settings


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate a large corpus: no broadcasts or AQE coalescing, and arbitrary Arrow batch splits."""
    monkeypatch.setattr(documents, "BROADCAST_BYTES", -1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(spark, conf_overrides):
        yield
