"""Strict RFC 4180 parsing for CSV with one record per line.

Spark's CSV reader tolerates malformed quoting and accepts numbers such as ``7,45`` and ``1e3``,
so it cannot reliably detect corrupt records. These expressions validate each line explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_of, with_computed_once
from millrace.schemas import Table

# Possessive quantifiers never backtrack, so matching is linear and cannot overflow the stack on very long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_BLANK_OR_COMMENT = r"\A(?:#| *+\z)"


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse ``line_text`` into the columns of ``table`` plus ``fault``, skipping blank lines and ``#`` comments.

    ``fault`` is the first failed check (``'bad_quoting'``, ``'bad_field_count'``, then ``'bad_number'``),
    or null for a valid line. Only bad quoting nulls every field. Otherwise, extra fields are ignored, and
    missing fields, empty fields and invalid numbers become null. Decimals are rounded to their scale,
    with ties rounded away from zero.
    """
    text = F.col("line_text")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"))
    raw_df = lines.where(~text.rlike(_BLANK_OR_COMMENT)).withColumn("_raw", raw_fields)
    # Quoting is valid if and only if rejoining the matched fields reproduces the line.
    unquoted = F.when(F.array_join("_raw", ",") == text, F.transform("_raw", _unquote))
    split_df = with_computed_once(raw_df, _fields=unquoted).drop("_raw")

    fields = {name: F.get("_fields", index) for index, name in enumerate(table.columns)}
    typed_df = split_df.withColumns(
        {name: _cast_field(fields[name], dtype) for name, dtype in table.types.items()}
    )
    all_casts_valid = all_of(
        F.col(name).isNotNull() | field.isNull() for name, field in fields.items()
    )
    parse_error = (
        F.when(F.col("_fields").isNull(), "bad_quoting")
        .when(F.size("_fields") != len(fields), "bad_field_count")
        .when(~all_casts_valid, "bad_number")
    )
    return typed_df.withColumn("fault", parse_error).drop("_fields")


def is_header(table: Table) -> Column:
    """Check whether ``line_text`` exactly matches the table's comma-separated column names."""
    return F.col("line_text") == ",".join(table.columns)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )


def _cast_field(field: Column, dtype: str) -> Column:
    if dtype == "string":
        return field
    if dtype not in ("int", "bigint") and not dtype.startswith("decimal"):
        raise ValueError(f"CSV lines cannot carry a column of type {dtype}")
    return F.when(
        field.rlike(_DECIMAL if dtype.startswith("decimal") else _INTEGER),
        F.trim(field).try_cast(dtype),
    )
