"""Detect credentials and distinguish live secrets from copied examples, using only DataFrame operations.

Regex patterns extract candidates. Each candidate is hashed, and distinct repositories and owners are counted per
hash across the corpus. A string shared by many owners is treated as a documentation example; a rare string that
looks random is probably live. No output or intermediate table stores a candidate's plaintext.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.tables import (
    KEY_ROW_BYTES,
    ScratchSpace,
    broadcast_if_small,
    repartition_if_small,
    select_texts,
)


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of credential. Capture group `group` holds the secret and must end where the match ends.

    Matches are leftmost and non-overlapping; those whose group is shorter than `min_length` are dropped. Findings
    of a `base` kind are always reported, and other findings only if they are live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


# Publicly known credential formats. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector(
        "vendor",
        r"(?:gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_)[A-Za-z0-9_-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{16,})", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,})",
        group=1,
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)
# Common placeholder values used instead of real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|x{5}|0{8}|123456|abcdefg"
MIN_DISTINCT_CHARACTERS = 6

_DOCUMENT_KEYS = ["doc_id", "text_key"]


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = 5,
    min_example_repos: int = 50,
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """Return one row per candidate secret in `docs` (`doc_id`, `text`), with its repository and owner counts.

    `verdict` is `example` if at least `min_example_owners` owners have the string, or multiple owners have it across
    at least `min_example_repos` repositories; else `placeholder` if it does not look random; else `live`. `reported`
    flags base and live findings. The other columns are `doc_id`, `text_key` (a hash of the id and text),
    `kind`, `kind_order`, `start` and `end` (0-based code point offsets, end exclusive), `match_start` (the start of
    the full match, such as the key name in an assignment), `secret_sha256`, `n_repositories` and `n_owners`.

    Null text is treated as empty, and texts are never truncated. A null id, repository or owner is treated as a
    regular value. Findings are deduplicated across rows with the same id and text. Empty input has no findings.
    """
    scratch = ScratchSpace(docs.sparkSession, "secrets")
    texts = select_texts(
        docs,
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
    )
    candidates = scratch.write(_candidates(repartition_if_small(texts), detectors))
    # Each step pre-aggregates to avoid skew, so a hot key reaches its final task as a few partial sums.
    secret_counts = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    n_owners = col("n_owners")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (col("n_repositories") >= min_example_repos)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_random"), "live")
        .otherwise("placeholder")
    )
    secret_counts = scratch.write(secret_counts)
    findings = scratch.write(
        candidates.join(
            broadcast_if_small(secret_counts, 3 * KEY_ROW_BYTES), "secret_sha256"
        )
        .withColumn("verdict", verdict)
        .withColumn("reported", col("base") | (col("verdict") == "live"))
        .drop("owner", "repository", "looks_random", "base")
        .distinct()
    )
    scratch.drop(candidates, secret_counts)
    return findings


def secrets_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` for each row of `docs`: reported findings by start and kind, or an empty array."""
    span = struct("start", "kind_order", "end", "kind", "verdict", "match_start")
    spans = (
        findings.filter("reported")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    keys = select_texts(docs).select(
        "doc_id", _text_key(col("doc_id"), col("text")).alias("text_key")
    )
    spans = spans.toDF("found_in", "found_key", "spans")
    join_condition = col("doc_id").eqNullSafe(col("found_in")) & (
        col("text_key") == col("found_key")
    )
    return keys.join(spans, join_condition, "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def redact(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each reported finding with `mask`, keeping all rows and columns. Overlapping findings share one mask.

    `length_column` is set to the length of each redacted text. Rows without findings are unchanged.
    """
    preceding = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("start", "kind_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unmasked_span = when(col("start") >= col("covered"), struct("covered", "start"))
    redactions = (
        findings.filter("reported")
        .withColumn("covered", coalesce(F.max("end").over(preceding), lit(0)))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            sort_array(collect_list(unmasked_span)).alias("stretches"),
            F.max("end").alias("tail"),
        )
    )
    redactions = ScratchSpace(docs.sparkSession, "redaction").write(redactions)
    redactions = broadcast_if_small(redactions, KEY_ROW_BYTES * (2 + size("stretches")))
    text = col("doc.text").cast("string")

    def extract_segments(characters: Column) -> Column:
        def slice_span(span: Column) -> Column:
            return array_join(
                F.slice(
                    characters, span["covered"] + 1, span["start"] - span["covered"]
                ),
                "",
            )

        return transform("cut.stretches", slice_span)

    # Split the text into characters once, since each substring call would rescan it from the start.
    segments = transform(array(split(text, "")), extract_segments)[0]
    masked = concat_ws(mask, segments, substr(text, col("cut.tail") + 1))
    join_condition = col("doc.doc_id").eqNullSafe(col("cut.doc_id"))
    join_condition &= _text_key(col("doc.doc_id").cast("long"), text) == col(
        "cut.text_key"
    )
    updates = {"text": masked, length_column: length(masked)}

    def apply_update(name: str) -> Column:
        old = col(f"doc.`{name}`")
        return (
            when(col("cut.tail").isNull(), old).otherwise(updates[name]).alias(name)
            if name in updates
            else old
        )

    return (
        docs.alias("doc")
        .join(redactions.alias("cut"), join_condition, "left")
        .select(*map(apply_update, docs.columns))
    )


def _text_key(doc_id: Column, text: Column) -> Column:
    return xxhash64(doc_id, text)


def _candidates(docs: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    """Return the matches of all detectors. End offsets are the running sum of gap and match lengths."""
    key_columns = [*_DOCUMENT_KEYS, "repository", "owner"]
    matches = concat(
        *(
            _extract_matches(kind_order, detector)
            for kind_order, detector in enumerate(detectors)
        )
    )
    secret = col("secret")
    n_distinct_chars = size(array_distinct(split(secret, "")))
    is_mixed = (
        secret.rlike("[0-9]")
        | (secret.rlike("[a-z]") & secret.rlike(".[A-Z]"))
        | (col("kind") == "access")
    )
    looks_random = (
        is_mixed
        & (n_distinct_chars >= MIN_DISTINCT_CHARACTERS)
        & ~secret.rlike(PLACEHOLDER_PATTERN)
    )
    running_window = (
        Window.partitionBy(*key_columns, "kind")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs.withColumn("text_key", _text_key(col("doc_id"), col("text")))
        .select(*key_columns, inline(matches))
        .withColumns(
            {
                "length": length(secret),
                "secret_sha256": sha2(secret, 256),
                "looks_random": looks_random,
            }
        )
        .drop("secret")
        .repartition(*_DOCUMENT_KEYS)
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .filter("long_enough")
        .withColumns(
            {
                "start": col("end") - col("length"),
                "match_start": col("end") - col("match_length"),
            }
        )
        .select(
            *key_columns,
            "kind",
            "kind_order",
            "start",
            "end",
            "match_start",
            "secret_sha256",
            "looks_random",
            "base",
        )
    )


def _extract_matches(kind_order: int, detector: Detector) -> Column:
    text = col("text")
    pattern = lit(detector.pattern)
    parts = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.group).alias("secret"),
    )

    def to_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(detector.kind).alias("kind"),
            lit(kind_order).alias("kind_order"),
            lit(detector.base).alias("base"),
            index.alias("serial"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("match_length"),
            (length(match["secret"]) >= detector.min_length).alias("long_enough"),
            match["secret"].alias("secret"),
        )

    matches = transform(
        F.filter(parts, lambda match: match["whole"].isNotNull()), to_match_struct
    )
    return when(text.rlike(detector.pattern), matches).otherwise(array())
