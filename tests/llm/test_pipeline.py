"""The corpus pipeline from stored documents to token ids."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from queuecast.llm import byte_bpe


def test_pipeline_cleans_and_encodes_documents(spark, sf0001, tmp_path):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 100").first()["text"]
    # Made-up texts beside the stored ones: two equal, one with an address, one that quotes the benchmark.
    same = "The ferry to the island leaves every morning when the weather allows it and returns before dark."
    texts = {-1: same, -2: same, -3: "Write to anna.berg@example.org about the boat and its new sails.",
             -4: f"We found this in an old exam: {passage}", -5: None}
    added = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    everything = documents.unionByName(added.withColumn("doc_id", F.col("doc_id").cast(
        documents.schema["doc_id"].dataType)), allowMissingColumns=True)
    everything.write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("benchmark", "labels"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")

    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    encoder = byte_bpe.encoding(byte_bpe.read_vocabulary("byte_bpe_50k.tiktoken"))
    decoded = {doc_id: encoder.decode_bytes(row.ids) for doc_id, row in kept.items()}
    assert all(hashlib.sha256(decoded[i]).hexdigest() == row.decoded_sha256 and row.n_tokens == len(row.ids)
               for i, row in kept.items())
    assert len(kept.keys() & {-1, -2}) == 1 and -4 not in kept
    assert decoded[-3].decode() == "Write to <email> about the boat and its new sails."
    assert len(kept) > documents.count() / 2
