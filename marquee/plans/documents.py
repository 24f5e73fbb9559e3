"""Jobs that build documents from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions import columns as C
from marquee.operators import documents as D
from marquee.plans.sync import load_judged
from marquee.session import materialize, run_folder
from marquee.sources.store import CollectionStore
from marquee.sources.tables import read_catalog


def build_movie_documents(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    """Full (or cursor-bounded) build: one document per dated film changed after
    ``cursor``.  Films with a NaN rating are written to a rejects table instead.

    The staged rows are written once to the run's folder so the documents and
    the rejects come from one pass over the bridges."""
    catalog = read_catalog(spark, root)
    films = D.changed_films(catalog.film_work, C.cursor_literal(cursor))
    out = run_folder(spark, "build_movie_documents")
    staged = materialize(D.stage_films(catalog, films, cursor is None), f"{out}/staging", "zstd")
    D.film_rejects_from_stage(staged).write.mode("errorifexists").parquet(f"{out}/rejects")
    return D.documents_from_stage(staged)


def film_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each film's distinct genre names, [] when none."""
    return D.film_genres(read_catalog(spark, root))


def film_members(spark: SparkSession, root: str) -> DataFrame:
    """Each film's distinct credited (id, name, role) entries, [] when none."""
    return D.film_members(read_catalog(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected items of a full build: NaN-rated films and links that cannot
    become members.  The rejects table is written, and so are the documents of the good
    films: bad rows do not stop the load."""
    catalog = read_catalog(spark, root)
    films = D.changed_films(catalog.film_work)
    out = run_folder(spark, "quarantine_bad_rows")
    store = CollectionStore(spark, f"{out}/documents")
    load_judged(D.judged_documents(D.stage_films(catalog, films, most=True)), store, C.MIN_CURSOR_TEXT, f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects").select("id", "stage", "reason", "ref")
