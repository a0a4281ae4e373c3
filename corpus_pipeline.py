"""Prepare a text corpus for training a language model, stage by stage.

Each stage takes what the one before it kept. The first four return documents
with all their columns; the last returns the encoded documents with their token
ids, ready to train on.

Null and empty texts pass every stage and end with no tokens; of those and of
repeated rows near-duplicate removal keeps one. Null ids and further columns
don't matter. Empty tables give an empty result.

Run it with ``run(spark, folder)``, where ``folder`` holds documents, labels and
benchmark. TOKENIZER_DIR names the folder of vocabulary files, and
spark.checkpoint.dir a folder that all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.llm import byte_bpe, decontamination, personal_data, simhash, toxicity
from queuecast.plans.common import load
from queuecast.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.fitted_model(docs, toxicity.training_labels(spark, sf_dir))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, load(spark, sf_dir, "benchmark", "item_id", "text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal_data.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents with the byte-level vocabulary, and decode them to check."""
    return byte_bpe.encoded_documents(docs, byte_bpe.read_vocabulary("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents, keeping each stage's result as Parquet in the shared folder."""
    docs = load(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
