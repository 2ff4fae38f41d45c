"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from shelfcast.llm import jobs, post
from shelfcast.llm.arrays import text_bytes
from shelfcast.llm.blocks import Blocks
from shelfcast.llm.chunks import split_into_chunks
from shelfcast.llm.prefix_free import (
    MatchLayout,
    Parse,
    ParseSuffixes,
    sort_corpus_suffixes,
    find_triggers,
)
from shelfcast.llm.repeats import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import assert_rows, run_duckdb_query


def assert_matches_brute_force(spark, docs, match_length=50, **options):
    result_rows = remove_duplicate_substrings(
        table(spark, docs), match_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_rows(actual, brute_force.remove_repeated_spans(docs, match_length))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0é", min_size=20, max_size=80), min_size=1, max_size=5),
    st.integers(8, 20),
)
def test_parse_yields_each_suffix_once_in_sorted_order(texts, match_length):
    data, offsets = text_bytes(pa.array([*texts, texts[0][3:]]))
    parse = Parse.of(
        data, offsets, np.arange(len(texts) + 1), MatchLayout(match_length)
    )
    _, positions, differs_from_prev = sort_corpus_suffixes(
        parse.records(np.arange(len(parse.at))), parse.layout
    )
    assert sorted(positions) == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - match_length + 1)
    ]
    windows = [data[pos : pos + match_length].tobytes() for pos in positions]
    assert windows == sorted(windows)
    assert list(differs_from_prev) == [
        prev != curr for prev, curr in zip([None, *windows], windows)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ab\0é", min_size=60, max_size=150), st.integers(8, 30))
def test_phrase_id_suffixes_match_byte_order_and_common_prefix_lengths(
    text, match_length
):
    layout = MatchLayout(match_length)
    data = np.frombuffer((text + text[7:]).encode(), np.uint8)
    windows = np.stack(
        [
            data[pos : pos + match_length]
            for pos in find_triggers(data[: -layout.reach], layout.trigger)
        ]
    )
    parse = ParseSuffixes.of(windows, layout)
    window_bytes = [window.tobytes() for window in windows]
    ids = parse.levels[0].tolist()
    ranks = parse.levels[-1].tolist()
    suffixes = [
        tuple(ids[pos:end])
        for start, end in pairwise(parse.bounds)
        for pos in range(start, end)
    ]
    rank_by_suffix = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    assert ranks == [rank_by_suffix[suffix] for suffix in suffixes] and len(
        parse.dictionary
    ) < len(ids)

    order = np.argsort(parse.ranks)
    assert [window_bytes[i] for i in order] == sorted(window_bytes)
    unequal_pairs = np.array(
        [
            pair
            for pair in pairwise(order)
            if window_bytes[pair[0]] != window_bytes[pair[1]]
        ],
        int,
    ).reshape(-1, 2)
    expected = [
        len(commonprefix([window_bytes[i], window_bytes[j]])) for i, j in unequal_pairs
    ]
    assert parse.common_bytes(*unequal_pairs.T).tolist() == expected


def test_removes_only_full_length_matches_from_later_documents(spark):
    passage = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    docs = [
        (5, f"<{passage}>{passage}"),
        (7, f"é{passage}!"),
        (8, passage[:49]),
        (1, passage[:25]),
        (2, passage[25:]),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(table(spark, docs)).collect()
    }
    assert (rows_by_id[7].spans, rows_by_id.pop(7).kept) == ([(2, 52)], "é!".encode())
    assert not any(row.spans for row in rows_by_id.values())


@pytest.mark.parametrize(
    ("match", "block_bytes"), [(50, 1 << 20), (50, 3000), (13, 3000), (121, 9000)]
)
def test_handles_edge_cases_duplicates_and_skewed_triggers(spark, match, block_bytes):
    rng = random.Random(match)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 25)
    texts = [edited(rng, original, rng.randrange(6)) for _ in range(20)]
    texts += [
        f"{generate_text(rng, 5)} {boilerplate} {generate_text(rng, 5)}"
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 700,
        "a" * 130,
        "ab" * 200,
        "ba" * 90,
        "\0" * 200,
        "\0" * 150,
        "😀" * 70,
        "x" + "😀" * 40,
    ]
    docs = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    duplicate_doc = (3, generate_text(rng, 40))
    null_id_doc = (None, generate_text(rng, 40))
    docs += [
        duplicate_doc,
        duplicate_doc,
        (3, original),
        null_id_doc,
        null_id_doc,
        (None, original),
    ]
    assert_matches_brute_force(spark, docs, match, block_bytes=block_bytes)


def test_multi_hop_routing_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(post, "MAX_FAN_OUT", 3)
    rng = random.Random(4)
    original = generate_text(rng, 100)
    assert_matches_brute_force(
        spark,
        [(doc_id, edited(rng, original, 12)) for doc_id in range(40)],
        block_bytes=2000,
    )


def test_handles_skewed_ids_exceeding_block_size(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    docs = [
        (doc_id, f"{generate_text(rng, 10)} {passage}")
        for doc_id in [5, None] * 40 + list(range(6, 30))
    ]
    assert_matches_brute_force(spark, docs + docs[:2] * 20, block_bytes=3000)


def test_handles_text_much_larger_than_block_size(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 40_000)
    assert_matches_brute_force(
        spark,
        [(2, long_text), (1, long_text[-300:]), (3, edited(rng, long_text, 200))],
        block_bytes=50_000,
    )


@pytest.mark.parametrize(("match", "block_bytes"), [(50, 1001), (13, 403), (121, 300)])
def test_chunking_handles_split_matches_split_characters_and_duplicate_rows(
    spark, match, block_bytes
):
    rng = random.Random(match)
    text_a, text_b = (
        generate_text(rng, 400, ["é", "語", "😀", "ta", "\0"]) for _ in range(2)
    )
    duplicate_doc = (4, edited(rng, text_a, 30))
    null_id_doc = (None, edited(rng, text_b, 30))
    docs = [
        (1, text_a[200:260]),
        (2, text_a),
        (3, text_a),
        duplicate_doc,
        duplicate_doc,
        (4, text_b),
        null_id_doc,
        null_id_doc,
        (5, text_b[-70:]),
    ]
    docs += [
        (6, "a" * block_bytes),
        (7, "a" * (block_bytes + 1)),
        *enumerate(EDGE_CASE_TEXTS, 8),
    ]
    assert_matches_brute_force(spark, docs, match, block_bytes=block_bytes)


def test_handles_long_text_among_unchunked_blocks(spark):
    rng = random.Random(3)
    docs = [(doc_id, generate_text(rng, 60)) for doc_id in range(100)]
    assert_matches_brute_force(
        spark,
        [*docs, (50, " ".join(text for _, text in docs[47:54]))],
        block_bytes=2000,
    )


def test_long_text_is_balanced_across_blocks(spark):
    blocks = split_into_chunks(
        Blocks.of(table(spark, [(1, "ab" * 500_000), (2, "short")]), 10_000), margin=49
    )
    sizes = [
        size
        for _, size in blocks.rows.groupBy("block").agg(F.sum(length("text"))).collect()
    ]
    assert len(sizes) == blocks.count and max(sizes) < 1.1 * blocks.size


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]], ids=["no_rows", "no_text"])
def test_handles_empty_input(spark, docs):
    assert_matches_brute_force(spark, docs)


def test_job_matches_brute_force_and_shuffles_texts_once(spark, small_data):
    actual_df = jobs.repeated_passages(spark, small_data)
    expected = brute_force.remove_repeated_spans(
        run_duckdb_query(small_data, "SELECT doc_id, text FROM documents").fetchall()
    )
    digests = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    ]
    assert_rows(actual_df, digests)
    assert (
        get_executed_plan(actual_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
