"""Deduplicate column headers: ``a, a, b, a`` becomes ``a, a.1, b, a.2``.

Suffixes already present in the header are skipped, so ``a, a, a.1`` becomes ``a, a.2, a.1``. Names
generated from different base names cannot collide, because splitting at the last dot is unambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_names(
    header: Sequence[str], fold: Callable[[str], str] = str
) -> list[str]:
    """Return unique column names for a header, comparing names after normalizing with ``fold``."""
    used_names = {fold(text) for text in header}
    seen = set()
    unique_names = []
    for text in header:
        name = text
        if fold(text) in seen:
            name = next(
                f"{text}.{n}" for n in count(1) if fold(f"{text}.{n}") not in used_names
            )
            used_names.add(fold(name))
        seen.add(fold(text))
        unique_names.append(name)
    return unique_names


def assign_column_names(cells_df: DataFrame, key: str) -> DataFrame:
    """Add a ``column_name``, unique per header, to cells of ``key``, ``col_index``, ``header_text``.

    Each header text is grouped with the cells that look like its suffixed variants. A group comes
    from a single header row, so it is never larger than one row of the input.
    """
    header_text = F.col("header_text")
    base_name = F.regexp_replace(header_text, r"\.\d+\z", "")
    used_df = cells_df.filter(base_name != header_text).select(
        key, base_name.alias("header_text"), header_text.alias("taken")
    )
    grouped_df = (
        cells_df.unionByName(used_df, allowMissingColumns=True)
        .groupBy(key, header_text)
        .agg(
            F.sort_array(F.collect_list("col_index")).alias("col_index"),
            F.collect_set("taken").alias("taken"),
        )
    )
    suffixes = F.sequence(F.lit(1), F.size("col_index") + F.size("taken"))
    candidates = F.transform(
        suffixes, lambda n: F.concat_ws(".", header_text, n.cast("string"))
    )
    unique_names = F.array_prepend(F.array_except(candidates, "taken"), header_text)
    return (
        grouped_df.withColumn("column_name", unique_names)
        .select(key, header_text, F.inline(F.arrays_zip("col_index", "column_name")))
        .filter(F.col("col_index").isNotNull())
    )
