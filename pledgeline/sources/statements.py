"""Parameterized SQL queries over the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame

from pledgeline.sources.tables import Tables


def run_parameterized_query(tables: Tables, query: str, params: Mapping) -> DataFrame:
    """Run Spark SQL in which ``{name}`` refers to a source table and ``:name`` to a parameter.

    Values are bound as typed parameters and never interpolated into the SQL text. For JDBC tables,
    Spark pushes the resulting filters down to the database.
    """
    names = {name for _, name, _, _ in Formatter().parse(query) if name}
    return tables.spark.sql(
        query, args=dict(params), **{name: tables[name] for name in names}
    )
