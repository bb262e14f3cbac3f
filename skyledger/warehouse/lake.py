"""The append-only data lake of immutable CSV files from which the bronze layer is loaded."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, when

from skyledger.operators.reshape import unpivot_by_label, union_all
from skyledger.sources.csv_files import FileSource, FolderFiles, Inbox, is_csv
from skyledger.sources.file_tasks import compute_checksums
from skyledger.sources.table import Table
from skyledger.sources.workspace import materialize
from skyledger.warehouse.datasets import DATASETS

log = logging.getLogger(__name__)


class Lake:
    """The raw files in `folder`, plus an optional `archive` of older files.

    An upload copies each file byte for byte under its original name. Uploads are atomic: files become visible
    only once all are copied, so they are loaded together even if the upload was interrupted and retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: FileSource | None = None
    ):
        self._folder = folder
        self._files = FolderFiles(spark, folder)
        self._parts = [self._files, archive] if archive else [self._files]
        self._last_upload = Table(spark, f"{folder}/_last_upload")

    def names(self) -> DataFrame:
        """Return one `file_name` per file in the lake, excluding files from an incomplete upload."""
        file_names = union_all(source.names() for source in self._parts)
        return (
            file_names.join(self._last_upload.read(), "file_name", "left_anti")
            if self._was_stopped()
            else file_names
        )

    def lines(self, file_names: DataFrame) -> DataFrame:
        """Read the lines of the given files without opening any others."""
        return union_all(source.lines(file_names) for source in self._parts)

    def upload(self, inbox: Inbox) -> DataFrame:
        """Copy the inbox's CSV files whose names are not yet in the lake.

        Returns each inbox `file_name` with its `outcome`: 'uploaded', 'skipped' (the name already
        exists in the lake, regardless of content) or 'ignored' (not a CSV file).
        """
        existing_files = self.names().withColumn("known", lit(True))
        outcome = (
            when(~is_csv(), "ignored")
            .when(col("known"), "skipped")
            .otherwise("uploaded")
        )
        inbox_files = inbox.names().join(existing_files, "file_name", "left")
        outcomes = materialize(
            inbox_files.select("file_name", outcome.alias("outcome"))
        )
        counts = dict(outcomes.groupBy("outcome").count().collect())
        uploaded = counts.get("uploaded", 0)
        skipped = counts.get("skipped", 0)
        if uploaded or self._was_stopped():
            self._add(
                inbox, outcomes.filter("outcome = 'uploaded'").select("file_name")
            )
        log.info(
            "Found %d CSV files in the inbox: %d uploaded, %d skipped.",
            uploaded + skipped,
            uploaded,
            skipped,
        )
        return outcomes

    def line_counts(self, file_names: DataFrame) -> DataFrame:
        """Return the `line_count` of each given file in the lake, including the header and empty lines."""
        lines = union_all(
            [file_names, self.lines(file_names).select("file_name", "line_no")]
        )
        return lines.groupBy("file_name").agg(count("line_no").alias("line_count"))

    def manifest(self, inbox: FolderFiles, outcomes: DataFrame) -> DataFrame:
        """Return the size and checksum of each CSV file in the folder after the upload that produced `outcomes`.

        `inbox_differs` flags skipped files whose content differs from the lake's copy; it is null if not skipped.
        """
        skipped_files = inbox.listing.join(
            outcomes.filter("outcome = 'skipped'"), "file_name", "left_semi"
        )
        inbox_checksums = compute_checksums(skipped_files).selectExpr(
            "file_name", "struct(byte_count, content_md5) AS offered"
        )
        lake_checksums = compute_checksums(self._files.listing.filter(is_csv())).join(
            outcomes, "file_name", "left"
        )
        return lake_checksums.join(inbox_checksums, "file_name", "left").selectExpr(
            "file_name",
            "outcome <=> 'uploaded' AS uploaded",
            "byte_count",
            "content_md5",
            "offered != struct(byte_count, content_md5) AS inbox_differs",
        )

    def _was_stopped(self) -> bool:
        return self._last_upload.marks.get("state") == "begun"

    def _add(self, inbox: Inbox, file_names: DataFrame) -> None:
        self._last_upload.overwrite(file_names, {"state": "begun"})
        inbox.copy_to(self._folder, file_names)
        self._last_upload.mark({"state": "finished"})
        self._files.note_added(file_names)


def build_file_inventory(file_names: DataFrame) -> DataFrame:
    """Count CSV files per class, which is the first dataset whose keyword is in the file name (case-insensitive).

    Raises `FileNotFoundError` if there are no CSV files, since nothing could be loaded.
    """
    csv_files = file_names.filter(is_csv())
    if csv_files.isEmpty():
        raise FileNotFoundError(
            "The lake holds no CSV file. Upload the history before loading it."
        )
    keywords = [dataset.file_word for dataset in DATASETS]
    file_class = coalesce(
        *(when(lower("file_name").contains(keyword), keyword) for keyword in keywords),
        lit("other"),
    )
    classes = [*keywords, "other"]
    counts = csv_files.agg(
        count("*").alias("total_files"),
        *(count_if(file_class == c).alias(c) for c in classes),
    )
    per_class = unpivot_by_label(
        "file_class", {name: [col(name).alias("file_count")] for name in classes}
    )
    return counts.select(per_class, "total_files")
