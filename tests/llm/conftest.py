from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from bidyard.llm.queries import load_training_encoding
from bidyard.llm.tokens import Encoding
from tests.support.tables import settings


@pytest.fixture(scope="session")
def encoding() -> Encoding:
    return load_training_encoding()


@pytest.fixture(scope="session")
def plain_ids(encoding: Encoding) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = encoding.tokenizer()
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        encoding.end_id,
    ]


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Spread even tiny tables over many partitions and Arrow batches."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.shuffle.partitions": "11",
    }
    with settings(spark, conf_overrides):
        yield
