"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, xxhash64

from skyledger.llm import plans
from skyledger.llm.bloom import BloomFilter
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.tables import ScratchSpace
from tests.llm.corpora import (
    SCHEMAS,
    collect_by_id,
    make_documents_df,
    random_text,
    uses_python_workers,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import data_dir, make_df, collect_dicts, collect_tuples


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def build_window_index(items):
    window_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            window_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    return window_index


def brute_force_overlap(text, window_index):
    doc_words, hits, item_ids = words(text), set(), set()
    for size in set(map(len, window_index)):
        for start in range(len(doc_words) - size + 1):
            if matched_ids := window_index.get(tuple(doc_words[start : start + size])):
                hits |= set(range(start, start + size))
                item_ids |= matched_ids
    return len(doc_words), hits, sorted(str(item_id) for item_id in item_ids - {None})


def hit_positions(row):
    return {
        position
        for span in row["spans"]
        for position in range(span["start"], span["end"])
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hits_match_brute_force_with_and_without_broadcast(spark, broadcast_bytes):
    passage = random_text("item", 30)
    items = [
        (2, passage),
        (10, passage),
        (3, "École"),
        (4, "they'll"),
        (5, "x y z"),
        (6, None),
        (7, "?!"),
    ]
    items += [(8, "go " * 12), (None, "row without an id"), (2, passage)]
    texts = [
        passage.upper().replace(" ", ",\n"),
        " ".join(passage.split()[:9]),
        "x y",
        "x_y-z x y z",
        "go " * 11,
    ]
    texts += [
        "École",
        *(
            f"{random_text(n, n)} {passage} {random_text(-n, 30)}"
            for n in (1000, 1015, 1023, 1024, 40_000)
        ),
    ]
    rows = with_edge_case_rows(texts)
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    result_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    results = collect_dicts(result_df)
    window_index = build_window_index(items)
    assert len(results) == len(set(rows)) and not uses_python_workers(result_df)
    for row in results:
        n_words, hits, item_ids = brute_force_overlap(
            dict(rows)[row["doc_id"]], window_index
        )
        assert (row["n_words"], hit_positions(row), row["item_ids"]) == (
            n_words,
            hits,
            item_ids,
        )
        assert (row["n_hit"], row["contaminated"]) == (len(hits), bool(hits))


@pytest.mark.parametrize(("n_blocks", "most_strangers"), [(300, 300), (1, 100_000)])
def test_bloom_filter_has_fixed_size_and_no_false_negatives_even_when_saturated(
    spark, n_blocks, most_strangers
):
    df = spark.range(110_000).withColumn("hash", xxhash64("id"))
    is_member = col("id") < 10_000
    bloom = BloomFilter.of(
        df.filter(is_member), "hash", ScratchSpace(spark, "test"), n_blocks
    )
    filtered_df = bloom.screen(df, "hash")
    assert bloom.table.count() == n_blocks and filtered_df.columns == df.columns
    assert (
        filtered_df.filter(is_member).count() == 10_000
        and filtered_df.filter(~is_member).count() <= most_strangers
    )
    assert bloom.screen(df, "hash", exempt=~is_member).count() == 110_000


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lower_containment_threshold_matches_regardless_of_edit_positions(
    spark, broadcast_bytes
):
    item_words = random_text("item", 10).split()
    edits = [
        {first, second, third}
        for first in range(10)
        for second in range(first + 1)
        for third in (first, 9)
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    "start",
                    *(
                        "other" if i in edited_positions else word
                        for i, word in enumerate(item_words)
                    ),
                    "end",
                ]
            ),
        )
        for doc_id, edited_positions in enumerate(edits)
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, " ".join(item_words))])
    docs = make_documents_df(spark, rows)
    results = collect_by_id(
        find_contamination(
            docs,
            benchmark_df,
            shingle=1,
            containment=0.8,
            broadcast_bytes=broadcast_bytes,
        )
    )
    for doc_id, edited_positions in enumerate(edits):
        assert results[doc_id]["n_hit"] == (
            10 if 10 - len(edited_positions) >= math.ceil(0.8 * 10) else 0
        )


def test_empty_tables(spark):
    empty_benchmark_df = make_df(spark, SCHEMAS["benchmark"])
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, "a b")])
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), empty_benchmark_df
    )
    assert collect_tuples(result_df, "doc_id", "n_words", "n_hit", "contaminated") == [
        (1, 2, 0, False)
    ]
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0


def test_sample_document_overlap_matches_brute_force(spark):
    window_index = build_window_index(
        (row["item_id"], row["text"]) for row in load_sample_rows("benchmark")
    )
    expected = [
        (
            row["doc_id"],
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for row in load_sample_rows("documents")
        for n_words, hits, item_ids in [brute_force_overlap(row["text"], window_index)]
    ]
    assert (
        collect_tuples(plans.benchmark_overlap(spark, data_dir("sf0.01"))) == expected
    )
    assert any(row[-1] for row in expected)
