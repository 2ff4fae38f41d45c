"""Turn raw documents into packed training sequences in five stages, each written as a Parquet table.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared

The data directory contains `documents.parquet` and `benchmark.parquet`; `TOKENIZER_DIR` is the tokenizer directory.
Every stage except the last preserves its input columns, including extra ones. Empty input produces empty output.
Every stage processes each text in full within a single task, regardless of its length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.jobs import build_training_sequences
from shelfcast.llm.quality import filter_by_quality
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.scratch import resolve_output_dir
from shelfcast.session import build_session
from shelfcast.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Wordless texts and null ids are not clustered."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences. A null or empty text yields only the end-of-document token id."""
    return build_training_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_copies", remove_near_copies),
    ("decontamination", decontaminate),
    ("secrets", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the last stage.

    Each stage is written under its name in `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. Nothing is overwritten: the run fails if a stage's output already exists.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = files.join(base_dir, f"{name}.parquet")
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training a language model."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
