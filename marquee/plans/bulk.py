"""Jobs around bulk request files and the collection itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.operators import bulk as BK
from marquee.plans.documents import build_movie_documents
from marquee.session import run_folder
from marquee.sources import files
from marquee.sources.store import CollectionStore
from marquee.sources.tables import read_bulk_lines, table_path


def document_to_json(spark: SparkSession, root: str) -> DataFrame:
    docs = build_movie_documents(spark, root)
    return docs.select("id", BK.document_json(docs).alias("json"))


def bulk_export_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Write the built documents as NDJSON bulk files (at most 100 documents per
    file) and return the pairs read back from those files."""
    docs = build_movie_documents(spark, root)
    out = f"{run_folder(spark, 'bulk_export_ndjson')}/bulk"
    records = BK.bulk_records(docs)
    BK.write_bulk_files(records, out)
    if not files.exists(spark, out):
        return records.limit(0)
    return BK.read_file_pairs(spark.read.text(out, wholetext=True))


def create_collection(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty collection with the strict schema (field kinds and
    analyzer in its metadata) when ``path`` does not exist; an existing one is
    returned untouched.  Creation errors propagate."""
    if files.exists(spark, path):
        existing = spark.read.parquet(path)
        S.enforce_layout(existing.schema)
        return existing
    spark.createDataFrame([], S.DOCUMENT).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def create_movies_collection(spark: SparkSession, root: str) -> DataFrame:
    return create_collection(spark, table_path(root, "movies_index"))


def validate_bulk_documents(spark: SparkSession, root: str) -> DataFrame:
    return BK.invalid_documents(read_bulk_lines(spark, root))


def ingest_bulk_lines(spark: SparkSession, lines: DataFrame, store: CollectionStore,
                      rejects_path: str) -> DataFrame:
    """Validate bulk lines, write the rejects, and commit the valid documents
    (later files win) as a delta upsert into the store's collection."""
    valid, rejects = BK.pair_documents(lines)
    rejects.write.mode("append").parquet(rejects_path)
    store.apply_changes(BK.latest_documents(valid))
    return store.current()


def load_bulk_files(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "load_bulk_files")
    store = CollectionStore(spark, f"{folder}/collection")
    store.adopt(table_path(root, "movies_index"))
    return ingest_bulk_lines(spark, read_bulk_lines(spark, root), store, f"{folder}/rejects")
