"""Lossless reading and writing of CSV files with a header row, in the spreadsheet dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pledgeline.functions.columns import column, or_blank
from pledgeline.operators.headers import deduplicate_names
from pledgeline.operators.ordering import assign_row_positions

# Quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cells may contain line breaks, so files are not splittable and each is read by a single task.
# This size also stays below the row limit of common spreadsheet programs.
ROWS_PER_FILE = 1_000_000


class HeaderMismatchError(ValueError):
    """Raised when the files of a table have different headers."""


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files, each with a header row."""
    writer = df.write.options(**_CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(path, header=True, quoteAll=True, lineSep="\n")


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Spark's auto-detection would rewrite newlines in cells."""
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        raise ValueError(f"{path} has no header line")
    return "\r\n" if first_line.value.endswith("\r") else "\n"


def _validate_headers(
    spark: SparkSession, path: str, header: list[str], options: dict
) -> None:
    """Raise ``HeaderMismatchError`` unless every file starts with exactly ``header``."""
    cell_cols = [f"cell_{index}" for index in range(len(header))]
    schema = ", ".join(f"{name} string" for name in [*cell_cols, "misfit"])
    lines = spark.read.csv(path, schema, columnNameOfCorruptRecord="misfit", **options)
    is_match = (F.array(*map(or_blank, cell_cols)) == F.lit(header)) & F.col(
        "misfit"
    ).isNull()
    header_checks = (
        lines.withColumn("line", F.monotonically_increasing_id())
        .groupBy(F.col("_metadata.file_path").alias("file_path"))
        .agg(F.min_by(is_match, "line").alias("agrees"))
    )
    if mismatch := header_checks.filter(~F.col("agrees")).first():
        raise HeaderMismatchError(f"The header of {mismatch.file_path} is not {header}")


def read_csv_with_header(
    spark: SparkSession, path: str, positions: str | None = None
) -> DataFrame:
    """Read CSV files as string columns named after the header. Empty cells are read as ``''``.

    Duplicate column names become ``a``, ``a.1`` and so on. The read fails if any file's header
    differs from the first file's. If ``positions`` names a column that the files lack, it is added
    as a row number starting at 2, ordered by file name and line.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": _detect_line_ending(spark, path),
    }
    header = [cell or "" for cell in spark.read.csv(path, **options).first()]
    names = deduplicate_names(header, fold=str.lower)
    schema = StructType([StructField(name, StringType()) for name in names])
    # Spark validates headers on read, but only if they are usable as column names.
    if enforce_schema := names != header or "" in header:
        _validate_headers(spark, path, header, options)
    raw_df = spark.read.csv(
        path, schema, header=True, enforceSchema=enforce_schema, **options
    )
    cell_cols = [or_blank(name).alias(name) for name in names]
    if positions is None or positions in names:
        return raw_df.select(*cell_cols)
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_line": F.monotonically_increasing_id(),
    }
    keyed_df = raw_df.select(
        *cell_cols, *(expr.alias(name) for name, expr in sort_keys.items())
    )
    numbered_df = assign_row_positions(keyed_df, list(sort_keys), name=positions)
    return numbered_df.select(positions, *map(column, names))
