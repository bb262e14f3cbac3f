"""Bronze layer: raw CSV records, parsed into typed columns but otherwise unchanged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger.functions.times import next_monotonic_timestamp, timestamp_ntz_literal
from skyledger.operators.csv_lines import parse_lines
from skyledger.operators.reshape import union_all
from skyledger.session import cached, run_concurrently
from skyledger.sources.csv_files import FileSource
from skyledger.sources.table import Table
from skyledger.sources.workspace import materialize
from skyledger.warehouse.datasets import Dataset
from skyledger.warehouse.layout import Warehouse, list_partitions_loaded_after

log = logging.getLogger(__name__)


def load_bronze(warehouse: Warehouse, dataset: Dataset, source: FileSource) -> int:
    """Ingest the dataset's files whose names are not in the load history, and return the file count.

    Valid lines go to bronze and malformed lines to quarantine, all with the same `load_no` and
    `load_timestamp`. The load history is committed last. If a load fails before that commit, the
    next load replaces its partial output, so retries never create duplicates.
    """
    bronze = warehouse.bronze[dataset]
    quarantine = warehouse.quarantine[dataset]
    history = warehouse.load_history[dataset]
    pending_files = source.names().filter(dataset.owns_file())
    if history.exists:
        pending_files = pending_files.join(history.read(), "file_name", "left_anti")
    pending_files = materialize(pending_files)
    file_count = pending_files.count()
    if file_count == 0 and history.exists:
        return 0

    committed_marks = history.marks
    marks = {
        "load_no": committed_marks.get("load_no", 0) + 1,
        "loaded_at": next_monotonic_timestamp(bronze.marks.get("loaded_at")),
    }
    audit_columns = {
        "load_no": lit(marks["load_no"]),
        "load_timestamp": timestamp_ntz_literal(marks["loaded_at"]),
    }

    def write_rows(table: Table, df: DataFrame) -> None:
        failed_load_chunks = table.chunks(
            list_partitions_loaded_after(table, committed_marks.get("loaded_at"))
        )
        table.replace(failed_load_chunks, df.withColumns(audit_columns), marks=marks)

    parsed = parse_lines(
        source.lines(pending_files).filter("line_no != 1 AND line_text != ''"),
        dataset.fields,
    )
    # Only malformed lines need their raw text, so null it out for valid lines before caching.
    with cached(
        parsed.withColumn("line_text", expr("nvl2(reason, line_text, NULL)"))
    ) as lines:
        valid_rows = lines.filter("reason IS NULL").drop("reason", "line_text")
        malformed_rows = lines.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line_text"
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_rows(bronze, valid_rows),
            lambda: write_rows(quarantine, malformed_rows),
        )
        history.append(
            _summarize_file_loads(pending_files, lines).withColumns(audit_columns),
            marks,
        )
    log.info("Load %d of %s took %d files.", marks["load_no"], dataset.name, file_count)
    return file_count


def _summarize_file_loads(file_names: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return line counts and a load status for each file, including files with no data lines."""
    status_sql = "CASE WHEN lines_bad = 0 THEN 'loaded' WHEN lines_loaded = 0 THEN 'failed' ELSE 'partial' END"
    return (
        union_all([file_names, parsed_lines.select("file_name", "line_no", "reason")])
        .groupBy("file_name")
        .agg(
            expr("count(line_no) AS lines_parsed"),
            expr("count(line_no) - count(reason) AS lines_loaded"),
            expr("count(reason) AS lines_bad"),
            expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
        )
        .withColumn("load_status", expr(status_sql))
    )
