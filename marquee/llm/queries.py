"""Jobs over a folder of corpus tables, one per operator.

Each takes the session and the folder that holds the ``<table>.parquet`` files, runs its
operator over the whole table and returns one row per document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, languages, manifest, near_duplicates, packing, pages, quality, repeats, secrets, topk, toxicity, urls, whitening


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer's JSON text; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document cut into power-of-two pieces of token ids, with a checksum of each."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer_definition(tokenizer))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.contamination(decontamination.find_passages(
        read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark")))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = languages.identify(docs.select("doc_id", "text", "held_out"), languages.learn(docs.where("NOT held_out")))
    first = F.try_element_at("languages", F.lit(1))
    return found.select("row.doc_id", "row.held_out", F.coalesce(first["lang"], F.lit(languages.UNKNOWN)).alias("lang_pred"),
                        F.coalesce(first["share"], F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth vector."""
    vectors = topk.quantized(read(spark, folder, "embeddings"))
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its address."""
    return urls.judge_urls(read(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = pages.main_texts(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that could be a credential, and how likely it is one."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", "path", "finding", "position", "probability", "is_secret")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text")
    index = toxicity.learn(docs, read(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, index).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by its 4-word n-grams, at a similarity of 0.85."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document, and how much, without the passages of 400 bytes or more
    that stand anywhere else.  A character that a cut splits is replaced in ``text``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    left = repeats.remove_repeats(docs, length=400, first_stays=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select("row.doc_id", (n_removed + F.octet_length("kept")).alias("n_bytes"), n_removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to keep, and the figures that decide."""
    judged = quality.judge_documents(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's first eight whitened components, with the share of variance
    that each explains."""
    vectors = whitening.vectors_of(read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.learn(vectors)
    white = whitening.whiten(vectors.select("vec_id", "vector"), model)
    error = whitening.identity_error(white, len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return white.select("row.vec_id", F.lit(model.n).cast("long").alias("n"), F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, checked against a copy in which
    one length in seven was tampered with."""
    docs = read(spark, folder, "documents")
    fields = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", fields(F.col("n_chars")).alias("leaf"), fields(
        F.when(tampered, F.try_add("n_chars", F.lit(1))).otherwise(F.col("n_chars"))).alias("claimed"))
    return manifest.prove(leaves, "lang", ["doc_id"]).select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified")
