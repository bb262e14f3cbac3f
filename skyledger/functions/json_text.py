"""Strict JSON parsing.

By default, `from_json` coerces any value to a string, accepts single quotes and ignores trailing
content after the first value. Here a field with the wrong type becomes null without affecting other
fields, and input that is not exactly one object can be detected.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, from_json, left, length, lit

# Maps each field name to its Spark type, or to the schema of a nested object.
JsonSchema = Mapping[str, "str | Layout"]

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# Matches the output of `from_json` when it coerces an array, object, boolean or number to a string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+|"-?Infinity")\z)'
_VARIANT_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT"}
_JSON_WHITESPACE = " \t\n\r"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BETWEEN = r'[^{}"]*+'
# Matches an object with balanced braces and up to two levels of nested objects.
_BALANCED_OBJECT_PATTERN = reduce(
    lambda inner, _: rf"\{{{_BETWEEN}(?:(?:{_STRING}|{inner}){_BETWEEN})*+\}}",
    range(3),
    "(?!)",
)


def parse_object(json_col: Column, schema: JsonSchema) -> Column:
    """Parse a JSON string once, for use by `is_complete_object` and `field_sql`."""
    return from_json(
        json_col, _struct_type({**schema, "flawed": "string"}), _PARSER_OPTIONS
    )


def is_complete_object(json_col: str, parsed_col: str) -> Column:
    """Check whether `json_col`, already parsed into `parsed_col`, is exactly one complete JSON object.

    The parser flags both type mismatches and syntax errors; parsing with an empty schema distinguishes them.
    There is no trailing content if dropping the last character leaves the object incomplete. Failed parses are
    slow, so a balanced-brace regex provides a fast path for typical shallow objects.
    """

    def starts_with_object(candidate: Column) -> Column:
        return parse_object(candidate, {})["flawed"].isNull()

    raw = col(json_col)
    trimmed = btrim(json_col, lit(_JSON_WHITESPACE))
    is_well_formed = col(f"{parsed_col}.flawed").isNull() | starts_with_object(raw)
    no_trailing_content = trimmed.startswith("{") & ~starts_with_object(
        left(trimmed, length(trimmed) - 1)
    )
    return (
        raw.isNotNull()
        & (raw.rlike(rf"\A{_BALANCED_OBJECT_PATTERN}\z") | no_trailing_content)
        & is_well_formed
    )


def field_sql(json_col: str, parsed_col: str, path: str, spark_type: str) -> str:
    """Build SQL to extract the field at a dotted `path` from `json_col`, already parsed into `parsed_col`.

    Only string values that may have been coerced from another type, such as "12", are parsed a second time.
    """
    value_sql = f"{parsed_col}.{path}"
    if spark_type != "string":
        return value_sql
    variant_schema = reduce(
        lambda inner, name: {name: inner}, reversed(path.split(".")), "variant"
    )
    type_sql = f"schema_of_variant(from_json({json_col}, '{_struct_type(variant_schema)}').{path})"
    return f"IF({value_sql} RLIKE r'{_MAYBE_NON_STRING_PATTERN}', IF({type_sql} = 'STRING', {value_sql}, NULL), {value_sql})"


def variant_field_sql(variant: str, json_path: str, spark_type: str) -> str:
    """Build SQL to extract a string or integer from a variant, yielding null on a type mismatch."""
    type_sql = f"schema_of_variant(try_variant_get({variant}, '{json_path}'))"
    value_sql = f"try_variant_get({variant}, '{json_path}', '{spark_type}')"
    return f"IF({type_sql} = '{_VARIANT_TYPES[spark_type]}', {value_sql}, NULL)"


def _struct_type(schema: JsonSchema) -> str:
    fields = (
        f"`{name}`: {dtype if isinstance(dtype, str) else _struct_type(dtype)}"
        for name, dtype in schema.items()
    )
    return f"struct<{', '.join(fields)}>"
