"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame operations.

Each item is split into sliding windows, and each window is represented as a set of positional shingles. If a
passage must contain `needed` of a window's `n` shingles, it contains at least one of any `n - needed + 1` of them.
Only that many shingles, the rarest in the corpus, are therefore joined with the documents. Each match determines
a candidate window position. Candidates outside the document bounds are dropped; the rest are verified word by word.

Even a large benchmark does not require shuffling the full corpus: fixed-size Bloom filters prefilter the corpus
shingles, and only those that pass are counted or shuffled.
"""

import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from skyledger.llm.bloom import BloomFilter
from skyledger.llm.tables import (
    BROADCAST_BYTES,
    KEY_ROW_BYTES,
    ScratchSpace,
    repartition_if_small,
    select_texts,
)

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Number of word positions that share one document excerpt within a task.
_EXCERPT_WORDS = 1024


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z. Null text yields an empty array."""
    normalized = translate(
        text,
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find windows of benchmark `items` (`item_id`, `text`) in `docs` (`doc_id`, `text`).

    A window is `window` consecutive words of an item; a shorter item with at least one word is a single window.
    It matches any equally long document span that has at least a `containment` fraction of its shingles at the
    same offsets, so 1.0 requires an exact match. Prefixes that occur in the corpus are broadcast if their estimated
    size is at most `broadcast_bytes`. Otherwise they are shuffle-joined with the words around each candidate
    match, which gives the same result.

    Returns one row per document with `doc_id`, `n_words`, `n_hit` (words covered by a match), `spans` (runs of
    such words, zero-based, end exclusive), `item_ids` (sorted as strings) and `contaminated`. Null text has no
    words, and texts are never truncated. Rows are deduplicated by ID and text; a null ID is treated like any
    other. Items with a null ID produce matches but are omitted from `item_ids`. If `items` is empty, every
    document is clean; if `docs` is empty, so is the result.
    """
    if not (1 <= shingle <= window and 0 < containment <= 1):
        raise ValueError(
            "Shingles must fit into the window, and containment must be above 0 and at most 1."
        )
    scratch = ScratchSpace(docs.sparkSession, "contamination")
    windows = scratch.write(_build_windows(items, window, shingle, containment))
    widths = windows.agg(collect_set("width")).first()[0] or [shingle]
    probes = _build_probes(repartition_if_small(select_texts(docs)), widths, window)

    window_shingles = _explode_window_shingles(windows, shingle)
    bloom_filter = BloomFilter.of(window_shingles, "shingle", scratch)
    frequencies = (
        bloom_filter.screen(probes.select("shingle"), "shingle")
        .groupBy("shingle")
        .count()
    )
    prefixes = scratch.write(
        _select_prefix_shingles(window_shingles, frequencies)
        .join(windows, "window_id")
        .drop("window_id")
    )
    scratch.drop(windows, bloom_filter.table)

    # Keep each document's first position through the join, so clean documents need no second pass.
    is_first = col("position") == 0
    if (
        prefixes.agg(F.sum(_estimate_prefix_bytes())).first()[0] or 0
    ) <= broadcast_bytes:
        prefixes = broadcast(prefixes)
    else:
        probes = _trim_probe_excerpts(
            BloomFilter.of(prefixes, "prefix", scratch).screen(
                probes, "shingle", is_first
            ),
            window,
        )
        # Force a sort-merge join: Spark would use the compressed file size and broadcast the oversized table.
        prefixes = prefixes.hint("merge")

    start = col("position") - col("offset")
    end = start + size("window")
    in_bounds = (start >= 0) & (end <= col("n_words"))
    meets_containment = _count_shared_shingles(
        start - col("excerpt_start"), window - shingle + 1
    ) >= col("needed")
    join_condition = (col("shingle") == col("prefix")) & when(
        in_bounds, meets_containment
    ).otherwise(False)
    is_match = col("window").isNotNull()
    hits = probes.join(prefixes, join_condition, "left").filter(is_match | is_first)
    per_document = hits.groupBy("doc_id", "text_key", "n_words").agg(
        collect_set(
            when(is_match, struct(start.alias("start"), end.alias("end")))
        ).alias("occurrences"),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return _build_report(per_document)


def _build_windows(
    items: DataFrame, window: int, shingle: int, containment: float
) -> DataFrame:
    """Return distinct windows with their item IDs, shingle width and required number of matching shingles.

    Window IDs are stable only after the result has been materialized.
    """
    tokenized = items.select(
        col("item_id").cast("string").alias("item_id"),
        split_words(col("text")).alias("words"),
    )
    window_starts = explode(
        sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    )
    return (
        tokenized.filter(size("words") > 0)
        .withColumn("first", window_starts)
        .groupBy(F.slice("words", col("first"), window).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("window_id", monotonically_increasing_id())
        .withColumn("width", least(size("window"), lit(shingle)))
        .withColumn("n_shingles", size("window") - col("width") + 1)
        .withColumn("needed", ceil(F.round(col("n_shingles") * containment, 9)))
    )


def _explode_window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Return one compact row per window shingle; the words are joined back after prefix selection."""
    return windows.withColumn(
        "offset", explode(sequence(lit(0), col("n_shingles") - 1))
    ).select(
        "window_id",
        "offset",
        _hash_shingle(col("window"), col("offset"), shingle).alias("shingle"),
        (col("n_shingles") - col("needed") + 1).alias("prefix_length"),
    )


def _estimate_prefix_bytes() -> Column:
    """Return an upper bound on a prefix row's size in the join hash table, in bytes."""
    strings = concat("window", "item_ids")
    return (
        2 * KEY_ROW_BYTES + 16 * size(strings) + octet_length(array_join(strings, ""))
    )


def _hash_shingle(words: Column, start: Column, width: int) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(width)))


def _build_probes(
    docs: DataFrame, widths: list[int], window: int, stride: int = _EXCERPT_WORDS
) -> DataFrame:
    """Return one row per position and shingle width, with an excerpt covering all windows at that position."""
    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("text_key"),
        split_words(col("text")).alias("words"),
    )
    last_position = greatest(col("n_words") - 1, lit(0))
    shingles = [
        _hash_shingle(col("excerpt"), col("position") - col("excerpt_start"), width)
        for width in widths
    ]
    return (
        tokenized.withColumn("n_words", size("words"))
        .withColumn("first", explode(sequence(lit(0), last_position, lit(stride))))
        .withColumn("excerpt_start", greatest(col("first") - window + 1, lit(0)))
        .withColumn(
            "excerpt",
            F.slice("words", col("excerpt_start") + 1, stride + 2 * (window - 1)),
        )
        .withColumn(
            "position",
            explode(sequence("first", least(col("first") + stride - 1, last_position))),
        )
        .withColumn(
            "shingle", explode(array(*shingles)) if len(shingles) > 1 else shingles[0]
        )
        .drop("words", "first")
    )


def _trim_probe_excerpts(probes: DataFrame, window: int) -> DataFrame:
    """Trim each excerpt to the words that a window containing the probe position can cover."""
    start = greatest(col("position") - window + 1, lit(0))
    excerpt = F.slice("excerpt", start - col("excerpt_start") + 1, 2 * window - 1)
    return probes.withColumns({"excerpt": excerpt, "excerpt_start": start})


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match must contain at least one.

    Shingles absent from the corpus cannot match and are dropped, which prunes most windows early.
    """
    rarity_window = Window.partitionBy("window_id").orderBy(
        col("count").asc_nulls_first(), "shingle", "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarity_window))
        .filter((col("rank") <= col("prefix_length")) & col("count").isNotNull())
        .select("window_id", col("shingle").alias("prefix"), "offset")
    )


def _count_shared_shingles(start: Column, max_shingles: int) -> Column:
    """Count the shingles that match the excerpt by position when the window is aligned at `start`.

    The sum is unrolled because a higher-order function would disable whole-stage codegen for the join.
    """
    width = col("width")
    matches = (
        (col("n_shingles") >= position)
        & (
            F.slice("excerpt", start + position, width)
            == F.slice("window", position, width)
        )
        for position in range(1, max_shingles + 1)
    )
    return reduce(operator.add, (is_match.cast("int") for is_match in matches))


def _build_report(per_document: DataFrame) -> DataFrame:
    positions = flatten(
        transform("occurrences", lambda span: sequence(span["start"], span["end"] - 1))
    )
    next_positions = transform("hit", lambda position: position + 1)
    starts = array_except("hit", next_positions)
    ends = array_except(next_positions, "hit")
    return per_document.withColumn("hit", sort_array(array_distinct(positions))).select(
        "doc_id",
        col("n_words").cast("long"),
        size("hit").cast("long").alias("n_hit"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        "item_ids",
        (size("occurrences") > 0).alias("contaminated"),
    )
