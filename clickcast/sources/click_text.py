"""Parse headed, whitespace-separated click text into typed rows.

Score set B arrives as text files: a header naming the click columns, then
one click per line. Separators may be single spaces, runs of spaces or tabs,
and lines may carry trailing white space or carriage returns, so a CSV reader
with a one-character separator would shift fields. Each line is instead
stripped, split on runs of white space and validated field by field with
built-in expressions; the work is a narrow, per-row projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.sources.tables import CLICK_FIELDS

# Plain decimal integers and decimal numbers: no exponent, NaN or infinity.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Columns that hold lists inside a string and are kept verbatim.
LIST_COLUMNS = {"item_category_list", "item_property_list", "predict_category_property"}
HEADER_FIRST_FIELD = "instance_id"


def _parse_field(raw: Column, name: str, dtype: T.DataType) -> Column:
    if name in LIST_COLUMNS:
        return raw
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # try_cast returns null when the value overflows the column type.
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(dtype))


# Field kinds, one per click column, for the single-pass validity check.
KIND_LIST, KIND_INT, KIND_BIGINT, KIND_DECIMAL = 0, 1, 2, 3


def _kind(name: str, dtype: T.DataType) -> int:
    if name in LIST_COLUMNS:
        return KIND_LIST
    if isinstance(dtype, T.IntegerType):
        return KIND_INT
    if isinstance(dtype, T.LongType):
        return KIND_BIGINT
    return KIND_DECIMAL


def _field_ok(raw: Column, kind: Column) -> Column:
    return (F.when(kind == KIND_LIST, F.lit(True))
            .when(kind == KIND_INT, raw.rlike(INTEGER_PATTERN) & raw.try_cast("int").isNotNull())
            .when(kind == KIND_BIGINT, raw.rlike(INTEGER_PATTERN) & raw.try_cast("bigint").isNotNull())
            .otherwise(raw.rlike(DECIMAL_PATTERN) & raw.try_cast("double").isNotNull()))


def line_is_valid(fields: Column) -> Column:
    """True when the split line has one field per click column and each field
    parses as its column's type.

    It is one pass over the field array. A filter on validity is pushed
    below the typed projection, and written field by field it would split
    the line once per column there.
    """
    kinds = F.array(*[F.lit(_kind(name, dtype)) for name, dtype in CLICK_FIELDS])
    every_field = F.forall(F.zip_with(fields, kinds, _field_ok), lambda ok: ok)
    return F.coalesce((F.size(fields) == len(CLICK_FIELDS)) & every_field, F.lit(False))


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields``: the stripped line split on runs of white space.

    Empty lines and header lines are removed.
    """
    stripped = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    return (lines
            .withColumn("_stripped", stripped)
            .filter(F.col("_stripped") != "")
            .withColumn("fields", F.split(F.col("_stripped"), r"\s+"))
            .filter(F.get(F.col("fields"), 0) != HEADER_FIRST_FIELD)
            .drop("_stripped"))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add typed click columns, ``valid`` and a ``reason`` for invalid lines."""
    n = len(CLICK_FIELDS)
    fields = F.col("fields")
    parsed = {name: _parse_field(F.get(fields, i), name, dtype)
              for i, (name, dtype) in enumerate(CLICK_FIELDS)}
    df = lines.withColumns(parsed)
    first_bad = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"invalid {name}"))
                             for name, _ in CLICK_FIELDS])
    reason = (F.when(F.size(fields) != n,
                     F.concat(F.lit(f"expected {n} fields, found "), F.size(fields).cast("string")))
              .otherwise(first_bad))
    return df.withColumn("reason", F.when(~line_is_valid(fields), reason)).withColumn(
        "valid", line_is_valid(fields))


def read_click_lines(lines: DataFrame) -> DataFrame:
    """Typed rows, one per valid data line, with source_file and line_no kept.

    Verbatim repeated lines each give a row.
    """
    df = parse_fields(split_lines(lines))
    return (df.filter("valid")
            .select("source_file", "line_no", *[name for name, _ in CLICK_FIELDS]))


def ingest_click_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed clicks, quarantine).

    Typed clicks hold one row per distinct valid field tuple, so verbatim
    repeats count once. Quarantine keeps source_file, line_no, the line and
    the reason it failed.
    """
    df = parse_fields(split_lines(lines))
    typed = (df.filter("valid")
             .select(*[name for name, _ in CLICK_FIELDS])
             .dropDuplicates())
    quarantine = df.filter(~F.col("valid")).select("source_file", "line_no", "line", "reason")
    return typed, quarantine

