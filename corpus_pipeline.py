"""From raw documents to training sequences.

``STAGES`` holds the steps in order.  Each takes the session, the documents that the step
before it left and the folder of the corpus tables.  All but the last return documents with
their columns unchanged, so steps can be left out or run alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, near_duplicates, packing, secrets, toxicity
from marquee.llm.queries import read, tokenizer_definition
from marquee.session import materialize, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose nearest labelled examples are toxic."""
    index = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, index).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id.

    Rows are told apart by a key of their own, so repeated ids and null ones count too."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("key"), row), run_folder(spark, "document_keys"))
    groups = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    kept = groups.join(rows.select("key", "row.doc_id"), "key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return rows.join(kept.hint("merge"), "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which at least a twentieth is benchmark passages."""
    found = decontamination.find_passages(docs, read(spark, sf_dir, "benchmark"))
    return decontamination.contamination(found).where("NOT contaminated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    return secrets.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into training sequences of token ids."""
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next
    stage reads it."""
    folder, docs = run_folder(spark, "corpus_pipeline"), read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), folder)
    return docs
