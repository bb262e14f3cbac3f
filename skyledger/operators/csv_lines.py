"""Strict, typed CSV parsing that tags malformed lines with a rejection reason instead of failing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, expr, when

from skyledger.operators.reshape import with_column_once

# Accepted format for each type. A cast alone would also accept 'NaN', '1d', or '2024' as a date.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
# A field is treated as quoted only if the quote opens at its start and closes at its end.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"\G({_QUOTED_PATTERN}|[^,]*+),"


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse `line_text` by position into the typed columns of `schema`, adding a `reason` for malformed lines.

    Empty fields become null. The reason is 'field_count', or else 'bad_value' if a field is invalid for
    its type. A single regex splits lines of any length, because Spark's tokenizer fails on very many fields.
    """
    split_df = with_column_once(
        lines_df,
        "raw",
        expr(f"regexp_extract_all(line_text || ',', r'{_FIELD_PATTERN}')"),
    )
    raw_cols = {name: f"`{name} as written`" for name in schema}
    raw_exprs = (
        f"{_unquote_sql(f'get(raw, {index})')} AS {col}"
        for index, col in enumerate(raw_cols.values())
    )
    cast_exprs = (
        f"{_cast_value_sql(raw_cols[name], data_type)} AS `{name}`"
        for name, data_type in schema.items()
    )
    cast_failed = " OR ".join(
        f"({col} IS NOT NULL AND `{name}` IS NULL)" for name, col in raw_cols.items()
    )
    reason = when(~array_size("raw").eqNullSafe(len(schema)), "field_count").when(
        expr(cast_failed), "bad_value"
    )
    typed_df = split_df.selectExpr("*", *raw_exprs).selectExpr("*", *cast_exprs)
    return typed_df.select(*lines_df.columns, *schema, reason.alias("reason"))


def _unquote_sql(field: str) -> str:
    is_quoted = (
        rf"""startswith({field}, '"') AND {field} RLIKE r'\A{_QUOTED_PATTERN}\z'"""
    )
    return f"""nullif(IF({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field}), '')"""


def _cast_value_sql(raw_col: str, data_type: str) -> str:
    if data_type == "string":
        return raw_col
    return rf"IF({raw_col} RLIKE r'\A *{_TYPE_PATTERNS[data_type]} *\z', try_cast({raw_col} AS {data_type}), NULL)"
