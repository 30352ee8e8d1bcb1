"""From raw documents to token ids: each stage works on all that the one before it kept.

Toxic documents go, one document of each near-duplicate group stays, documents that hold benchmark
questions go, live credentials are masked, and the remaining texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import byte_bpe, decontamination, near_duplicates, secret_scan, toxicity
from millrace.llm.stored import stored
from millrace.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that the toxicity model, learned from ``labels``, doesn't reject."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(read_table(spark, tables, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, whatever doc_id its rows have."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    found = near_duplicates.near_duplicate_components(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    dropped = stored(found.where("not kept").select(F.col("doc_id").alias("row")), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that hold no benchmark question."""
    return decontamination.without_benchmark(docs, read_table(spark, tables, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps all documents and masks credentials that aren't widely copied examples."""
    return secret_scan.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers."""
    encoded = byte_bpe.with_token_ids(docs.select("doc_id", "lang", "source", "text"), byte_bpe.default_rank_file())
    return encoded.withColumn("n_tokens", F.expr("cast(octet_length(ids) div 4 as long)"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables)
