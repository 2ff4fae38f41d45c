"""Test token counting and sequence packing against full-text tokenization."""

import json
import random
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import jobs, packing
from shelfcast.llm.packing import BestFitPacker, Piece, pack_documents
from shelfcast.llm.pretokens import SharedTokenizer, resolve_tokenizer_path
from shelfcast.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows, run_duckdb_query

TOKENIZERS = [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER]
FRAGMENTS = [*"   \n\n\t\r,.'!1é́\xa0 　\x85\x1cΣİß語😀<|"]
FRAGMENTS += ["'s", "'ll", "a", " où", "й", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


def encoded(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def generate_edge_case_docs() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        "z" * 20_000,
        *(generate_text(rng, rng.randrange(90)) for _ in range(150)),
    ]
    return list(
        enumerate(
            texts + ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(50)], -5
        )
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    tokenizer = SharedTokenizer.from_file(spark, resolve_tokenizer_path(name))
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    pre_tokens = tokenizer.pre_tokenize(pa.array(texts))
    ids = (
        tokenizer.encode_each(tokenizer.load(), pre_tokens.distinct)
        .take(pre_tokens.indexes)
        .to_pylist()
    )
    assert [
        sum(ids[start:end], [])
        for start, end in zip(pre_tokens.offsets, pre_tokens.offsets[1:])
    ] == encoded(name, texts)
    assert tokenizer.pre_tokenize(
        pa.array(["So, so.\nSo so"])
    ).distinct.to_pylist() == ["So", ",", " so", ".", "\n"]


def test_unrecognized_tokenizer_config_falls_back_to_full_texts(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)).to_str()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "_"}})
    )
    tokenizer = SharedTokenizer.from_file(spark, str(tmp_path / "other.json"))
    assert tokenizer.pre_tokenize(pa.array(["a b, c"])).distinct.to_pylist() == [
        "a b, c"
    ]


@pytest.mark.parametrize(
    "broadcast", [0, 300, 10**6], ids=["all_shuffled", "both_joins", "all_broadcast"]
)
def test_counts_are_independent_of_broadcast_limit(spark, broadcast):
    docs = [
        *generate_edge_case_docs(),
        (1, "again and again"),
        (1, "again and again"),
        (None, "no id"),
    ]
    expected = zip(docs, encoded(jobs.COUNTING_TOKENIZER, [text for _, text in docs]))
    actual_df = count_tokens(
        table(spark, docs), resolve_tokenizer_path(jobs.COUNTING_TOKENIZER), broadcast
    )
    assert_rows(
        actual_df,
        [
            (doc_id, len((text or "").encode()), len(ids))
            for (doc_id, text), ids in expected
        ],
    )


def test_token_counts_job_matches_tokenizer(spark, small_data):
    doc_ids, texts = zip(
        *run_duckdb_query(small_data, "SELECT doc_id, text FROM documents").fetchall()
    )
    token_counts = map(len, encoded(jobs.COUNTING_TOKENIZER, texts))
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in zip(doc_ids, texts, token_counts)
    ]
    assert_rows(jobs.token_counts(spark, small_data), expected)


def test_documents_can_be_reconstructed_from_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITIONS_PER_MERGE", 2)
    docs = [*generate_edge_case_docs(), (None, "no id")]
    packer = BestFitPacker(length=128, open_windows=6, max_padding=2)
    sequences = pack_documents(
        table(spark, docs), resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 1, packer
    ).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, next_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == next_offset and piece.length > 0
            next_offset += piece.length
            pieces_by_doc[piece.doc_id, piece.doc_tokens][piece.start] = ids[
                piece.offset : next_offset
            ]
        assert next_offset == len(ids) == sequence.n_tokens <= 128
    reconstructed = {
        key: sum((pieces[start] for start in sorted(pieces)), [])
        for key, pieces in pieces_by_doc.items()
    }
    expected = zip(docs, encoded(jobs.PACKING_TOKENIZER, [text for _, text in docs]))
    assert reconstructed == {
        (doc_id, len(ids) + 1): [*ids, 1] for (doc_id, _), ids in expected
    }
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        n_tokens for _, n_tokens in reconstructed
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 126 for sequence in sequences) <= 2


def test_packer_picks_best_fit_window_and_emits_fullest_when_none_fits():
    def pack_sizes(sizes: list[int], max_padding: int) -> list[list[int]]:
        documents = [
            Piece(doc_id, 0, size, np.zeros(size, np.uint32))
            for doc_id, size in enumerate(sizes)
        ]
        windows = BestFitPacker(10, 2, max_padding).pack(documents, count())
        return [[len(piece.ids) for piece in window.pieces] for window in windows]

    assert pack_sizes([5, 7, 3, 5], 0) == [[7, 3], [5, 5]]
    assert pack_sizes([6, 8, 5], 0) == [[8, 2], [6, 3]]
    assert pack_sizes([6, 8, 5], 2) == [[8], [6], [5]]
    assert pack_sizes([4, 23], 0) == [[10], [10], [4, 3]]


def test_packing_job_has_correct_checksums_and_low_padding(spark, small_data):
    doc_ids, texts = zip(
        *run_duckdb_query(small_data, "SELECT doc_id, text FROM documents").fetchall()
    )
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(doc_ids, encoded(jobs.PACKING_TOKENIZER, texts))
    }
    pieces = jobs.packed_pieces(spark, small_data).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start :][: row.length].tobytes())
        for row in pieces
    )
    total_tokens = sum(row.length for row in pieces)
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 2048 * (len({row.sequence_id for row in pieces}) - 1)
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    assert (
        count_tokens(table(spark, []), path).isEmpty()
        and pack_documents(table(spark, []), path, 1).isEmpty()
    )
    assert_rows(count_tokens(table(spark, [(1, None)]), path), [(1, 0, 0)])
    (sequence,) = pack_documents(table(spark, [(1, None)] * 4), path, 9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [9] * 4


@pytest.mark.parametrize(
    "collide", [False, True], ids=["distinct_hashes", "equal_hashes"]
)
def test_pre_token_cache_avoids_rehashing_and_handles_collisions(
    spark, monkeypatch, collide
):
    span_counts = []
    original_hash_spans = packing.hash_spans

    def spy_hash_spans(data, starts, lengths):
        span_counts.append(len(starts))
        return original_hash_spans(data, starts, lengths) * np.uint64(not collide)

    monkeypatch.setattr(packing, "hash_spans", spy_hash_spans)
    texts = ["one Two ÉTÉ Жук four", None, "one five Two", "one"]
    tokenizer = SharedTokenizer.from_file(
        spark, resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    )
    batches = (
        pa.record_batch({"doc_id": [1], "text": pa.array([text], pa.string())})
        for text in texts
    )
    actual = [
        piece.ids[:-1].tolist()
        for piece in packing.encode_documents(batches, tokenizer, 0)
    ]
    assert actual == encoded(jobs.PACKING_TOKENIZER, texts) and span_counts == [
        5,
        0,
        3,
        1,
    ]
