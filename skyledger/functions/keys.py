"""Column expressions for building and matching keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, substring_index, trim, upper


def clean_name(name: Column | str) -> Column:
    """Uppercase a location name and trim leading and trailing spaces. Tabs are preserved."""
    return upper(trim(name))


def observation_key(observed_at: Column, location: Column) -> Column:
    """Return the MD5 of a date or `timestamp_ntz` (truncated to seconds) and a location name, joined by a dash.

    The key is independent of dimension keys, so it stays stable when a dimension is rebuilt.
    """
    truncated_time = substring_index(observed_at.cast("string"), ".", 1)
    return md5(concat(truncated_time, lit("-"), location))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches the entire string."""
    return text.rlike(rf"(?d)\A(?:{pattern})\z")
