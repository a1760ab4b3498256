"""Small literal DataFrames, built inside the JVM to avoid starting a Python worker."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from JSON-serializable ``rows``. If empty, the optimizer can prune it."""
    array_type = ArrayType(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))), array_type, {"mode": "FAILFAST"}
    )
    df = spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
    return df if rows else df.limit(0)
