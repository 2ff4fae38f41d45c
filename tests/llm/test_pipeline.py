"""End-to-end tests for the corpus pipeline. The credential and the low-quality documents are synthetic."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import jobs
from shelfcast.llm.pretokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, generate_text, table
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, data_dir, docs, benchmark_items):
    table(spark, [(*doc, None, None, None) for doc in docs], SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output_dir):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    clean = [(doc_id, generate_text(rng, 200)) for doc_id in [*range(30), None]] + [
        (30, generate_text(rng, 30_000))
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 50),
        (-1, generate_text(rng, 90).replace(" ", " | ")),
    ]
    duplicates = [(40, clean[0][1]), (41, edited(rng, clean[1][1], 1)), clean[2]]
    contaminated = [(42, f"{generate_text(rng, 99)} {benchmark_text}")]
    prefix = generate_text(rng, 99)
    with_secret = [(43, f"{prefix} password=hunter2hunter2")]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + with_secret + contaminated + duplicates + low_quality,
        [(1, benchmark_text)],
    )
    sequences = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    redacted = [*clean, (43, f"{prefix} password=[REDACTED]")]
    expected = [
        clean + with_secret + contaminated + duplicates,
        clean + with_secret + contaminated,
        clean + with_secret,
        redacted,
    ]
    for (stage_name, _), docs in zip(corpus_pipeline.STAGES, expected):
        stage_df = spark.read.parquet(f"{output_dir}/{stage_name}.parquet")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert_rows(stage_df.select("doc_id", "text"), docs)
    assert_rows(
        stage_df.select("doc_id", "n_chars"),
        [(doc_id, len(text)) for doc_id, text in redacted],
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    packed_ids = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert sorted(packed_ids) == sorted(
        token for _, text in redacted for token in [*tokenizer.encode(text).ids, 1]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
