"""Tests that strict JSON parsing matches Python's parser on truncated or corrupted input."""

import json
import random

from pyspark.sql.functions import col, expr, struct, when

from skyledger.functions.json_text import field_sql, is_complete_object, parse_object
from tests.support import make_df, collect_tuples

SAMPLE_JSON = r'{"at":{"x":-40.25,"y":3e1,"name":"A\"é"},"list":[{"id":7},null],"on":true,"name":"Aber","count":12}'
JSON_SCHEMA = {
    "at": {"x": "double", "y": "double", "name": "string"},
    "list": "variant",
    "name": "string",
    "count": "int",
}
FIELD_TYPES = {"at.x": "double", "at.name": "string", "name": "string", "count": "int"}


def generate_corrupted_json():
    """Generate synthetic fuzz inputs by mutating, truncating and appending to sample JSON."""
    rng = random.Random(8)
    payloads = {SAMPLE_JSON[:length] for length in range(len(SAMPLE_JSON) + 1)}
    for _ in range(6000):
        pos = rng.randrange(len(SAMPLE_JSON) + 1)
        mutated = (
            SAMPLE_JSON[:pos]
            + rng.choice(["", *"{}[]\",:.-e1x'\\ "])
            + SAMPLE_JSON[pos + rng.randrange(2) :]
        )
        payloads |= {mutated, mutated[: rng.randrange(len(mutated))]}
    nested_json = '{"name":"}","list":[{"a":{"b":{"c":{}}}}]}'
    suffixes = (
        "",
        " \n",
        "}",
        "{}",
        ',{"end_of_text":true}',
        '],"elements":[{"name":"A"}',
    )
    return payloads | {
        base + suffix
        for base in (SAMPLE_JSON, nested_json, '{"flawed":"x"}')
        for suffix in suffixes
    }


def extract_expected_fields(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    fields = {}
    for path, data_type in FIELD_TYPES.items():
        value = document
        for name in path.split("."):
            value = value.get(name) if isinstance(value, dict) else None
        fields[path] = (
            value
            if type(value)
            in {"double": (int, float), "string": (str,), "int": (int,)}[data_type]
            else None
        )
    return fields


def test_corrupted_json_parsing_matches_python_parser(spark):
    df = make_df(spark, "text string", [(text,) for text in generate_corrupted_json()])
    fields = (
        expr(field_sql("text", "parsed", path, data_type)).alias(path)
        for path, data_type in FIELD_TYPES.items()
    )
    fields_col = when(is_complete_object("text", "parsed"), struct(*fields)).alias(
        "fields"
    )
    decoded = collect_tuples(
        df.withColumn("parsed", parse_object(col("text"), JSON_SCHEMA)).select(
            "text", fields_col
        )
    )
    assert [
        (text, actual)
        for text, actual in decoded
        if actual != extract_expected_fields(text)
    ] == []
