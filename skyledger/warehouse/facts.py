"""Fact tables: silver rows enriched with dimension keys, a hashed surrogate key and category columns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, hour, octet_length

from skyledger.functions.keys import observation_key
from skyledger.functions.times import (
    DAY,
    next_monotonic_timestamp,
    timestamp_ntz_literal,
)
from skyledger.operators.reshape import union_all
from skyledger.operators.upsert import upsert
from skyledger.session import MAX_BROADCAST_BYTES
from skyledger.sources.table import Marks
from skyledger.warehouse.datasets import Dataset
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Estimated size of a governorate row in a join's hash table, excluding its name.
_DIMENSION_ROW_BYTES = 64


def with_dimension_keys(
    silver: DataFrame, dataset: Dataset, dim_governorate: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add `governorate_key` and `date_key`, which are null when no dimension row matches.

    The date dimension has a fixed size and is always broadcast. The governorate dimension grows with the
    data, so Spark broadcasts it while its stored size allows, and splits skewed partitions otherwise.
    """
    governorate_keys = dim_governorate.selectExpr(
        "governorate_name AS governorate", "governorate_key"
    )
    return (
        silver.withColumn("date_value", col(dataset.time_column).cast("date"))
        .join(
            broadcast(dim_date.select("date_value", "date_key")), "date_value", "left"
        )
        .join(governorate_keys, "governorate", "left")
    )


def fact_rows(
    silver: DataFrame, dataset: Dataset, dim_governorate: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build fact rows from the given silver rows.

    Rows with no match in the governorate dimension are skipped. Dates outside the date dimension get
    a null `date_key`, which the data quality checks report.
    """
    obs_time = col(dataset.time_column)
    joined = with_dimension_keys(silver, dataset, dim_governorate, dim_date)
    return joined.filter("governorate_key IS NOT NULL").select(
        observation_key(obs_time, col("governorate")).alias(dataset.fact_key),
        "governorate_key",
        "date_key",
        obs_time,
        *([hour(obs_time).alias("hour_of_day")] if dataset.step < DAY else []),
        *(name for name in dataset.measures.values() if name in silver.columns),
        *(
            categorize(col(measure)).alias(name)
            for name, (categorize, measure) in dataset.fact_categories.items()
        ),
        "load_timestamp",
        "transform_timestamp",
        timestamp_ntz_literal(next_monotonic_timestamp(None)).alias("created_at"),
    )


def load_fact(
    warehouse: Warehouse, dataset: Dataset, *, full_refresh: bool = False
) -> None:
    """Upsert facts for silver rows changed since the last run, or rebuild the table if `full_refresh` is set.

    Rows skipped because of a missing governorate are backfilled on the first run after it is added.
    If the dimension was rebuilt, existing facts are rekeyed first.

    Fact tables share silver's partition layout, so building or rekeying needs no shuffle as long as the
    dimension can be broadcast.
    """
    silver = warehouse.silver[dataset]
    fact = warehouse.facts[dataset]
    dimension = warehouse.dim_governorate
    governorates = dimension.read()
    dates = warehouse.dim_date.read()
    dimension_marks = {
        f"dimension_{name}": timestamp for name, timestamp in dimension.marks.items()
    }
    marks = {
        "silver_version": silver.version,
        "transformed_at": silver.marks["transformed_at"],
        **dimension_marks,
    }
    if (
        fact.exists
        and not full_refresh
        and fact.marks.get("dimension_built_at") != marks.get("dimension_built_at")
    ):
        _rekey_and_backfill_facts(warehouse, dataset, {**fact.marks, **dimension_marks})
    committed_marks = fact.marks
    if full_refresh or not fact.exists:
        can_broadcast = _fits_broadcast(governorates)
        fact_df = fact_rows(
            silver.read(),
            dataset,
            broadcast(governorates) if can_broadcast else governorates,
            dates,
        )
        fact.overwrite(fact_df, marks, gathered=can_broadcast)
    elif committed_marks != marks:
        is_new = col("transform_timestamp") > timestamp_ntz_literal(
            committed_marks["transformed_at"]
        )
        pending_rows = silver.read(
            after_version=committed_marks["silver_version"]
        ).filter(is_new)
        if committed_marks["dimension_updated_at"] != marks["dimension_updated_at"]:
            new_governorates = governorates.filter(
                col("updated_at")
                > timestamp_ntz_literal(committed_marks["dimension_updated_at"])
            )
            backfill_rows = (
                silver.read()
                .filter(~is_new)
                .join(
                    new_governorates,
                    expr("governorate = governorate_name"),
                    "left_semi",
                )
            )
            pending_rows = pending_rows.union(backfill_rows)
        upsert(
            fact,
            fact_rows(pending_rows, dataset, governorates, dates),
            [dataset.fact_key],
            marks=marks,
        )
    log.info(
        "Fact %s holds the silver rows transformed up to %s.",
        dataset.name,
        marks["transformed_at"],
    )


def _rekey_and_backfill_facts(
    warehouse: Warehouse, dataset: Dataset, marks: Marks
) -> None:
    """Remap facts to the rebuilt dimension's keys, and backfill facts for previously missing governorates."""
    fact = warehouse.facts[dataset]
    governorates = warehouse.dim_governorate.read()
    old_keys = governorates.limit(0)
    if warehouse.retired_keys.exists:
        old_keys = warehouse.retired_keys.read().filter(
            (col("built_at") == fact.marks.get("dimension_built_at", ""))
            & (
                col("updated_at")
                <= timestamp_ntz_literal(fact.marks["dimension_updated_at"])
            )
        )
    if can_broadcast := _fits_broadcast(union_all([old_keys, governorates])):
        old_keys = broadcast(old_keys)
        governorates = broadcast(governorates)
    new_keys = governorates.selectExpr("governorate_name", "governorate_key AS new_key")
    key_mapping = old_keys.join(new_keys, "governorate_name").select(
        "governorate_key", "new_key"
    )
    rekeyed_facts = fact.read().join(
        broadcast(key_mapping) if can_broadcast else key_mapping, "governorate_key"
    )
    backfill_rows = (
        warehouse.silver[dataset]
        .read()
        .join(old_keys, expr("governorate = governorate_name"), "left_anti")
    )
    new_facts = fact_rows(
        backfill_rows, dataset, governorates, warehouse.dim_date.read()
    )
    fact_df = union_all(
        [
            new_facts,
            rekeyed_facts.drop("governorate_key").withColumnRenamed(
                "new_key", "governorate_key"
            ),
        ]
    )
    fact.overwrite(fact_df, marks, gathered=can_broadcast)


def _fits_broadcast(dimension: DataFrame) -> bool:
    estimated_bytes = (
        dimension.agg(
            F.sum(octet_length("governorate_name") + _DIMENSION_ROW_BYTES)
        ).first()[0]
        or 0
    )
    return estimated_bytes <= MAX_BROADCAST_BYTES
