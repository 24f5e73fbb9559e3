"""Report and exact-query jobs over the catalogue, the change exports and the
stored collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog_reports as CR
from marquee.operators import index_reports as IR
from marquee.operators import sketches as SK
from marquee.plans.documents import build_movie_documents
from marquee.plans.search import collection_index
from marquee.sources.tables import read_catalog, read_index, read_updates


def match_all_documents(spark: SparkSession, root: str) -> DataFrame:
    return IR.match_all(read_index(spark, root))


def lookup_documents_by_id(spark: SparkSession, root: str) -> DataFrame:
    return IR.lookup(read_index(spark, root), read_updates(spark, root))


def sort_by_title(spark: SparkSession, root: str) -> DataFrame:
    return IR.sort_by_title(read_index(spark, root))


def genre_facet(spark: SparkSession, root: str) -> DataFrame:
    return IR.genre_facet(read_index(spark, root))


def actor_facet(spark: SparkSession, root: str) -> DataFrame:
    return IR.actor_facet(read_index(spark, root))


def films_without_directors(spark: SparkSession, root: str) -> DataFrame:
    return IR.films_without_directors(read_index(spark, root))


def search_by_genre_term(spark: SparkSession, root: str) -> DataFrame:
    return IR.documents_with_genre(read_index(spark, root), read_catalog(spark, root).genre)


def find_placeholder_text(spark: SparkSession, root: str) -> DataFrame:
    return IR.placeholder_text(read_index(spark, root))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    return IR.audit(read_index(spark, root))


def stale_index_documents(spark: SparkSession, root: str) -> DataFrame:
    return IR.stale_documents(read_index(spark, root), read_catalog(spark, root).film_work)


def document_diff(spark: SparkSession, root: str) -> DataFrame:
    return IR.document_diff(read_index(spark, root), build_movie_documents(spark, root))


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    return IR.filmography(build_movie_documents(spark, root), read_catalog(spark, root).person)


def dangling_links_report(spark: SparkSession, root: str) -> DataFrame:
    return CR.dangling_links(read_catalog(spark, root))


def duplicate_links_report(spark: SparkSession, root: str) -> DataFrame:
    c = read_catalog(spark, root)
    return CR.duplicate_links(c.genre_film_work, c.person_film_work)


def unknown_roles_report(spark: SparkSession, root: str) -> DataFrame:
    return CR.role_usage(read_catalog(spark, root).person_film_work)


def duplicate_person_names(spark: SparkSession, root: str) -> DataFrame:
    return CR.shared_person_names(read_catalog(spark, root).person)


def multi_role_people(spark: SparkSession, root: str) -> DataFrame:
    c = read_catalog(spark, root)
    return CR.multi_role_credits(c.person_film_work, c.person)


def latest_film_versions(spark: SparkSession, root: str) -> DataFrame:
    return CR.latest_versions(read_updates(spark, root))


def late_change_detection(spark: SparkSession, root: str) -> DataFrame:
    return CR.late_changes(read_updates(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct indexed terms per field, estimated with an HLL sketch per field."""
    postings = collection_index(spark, root).postings
    return SK.approx_distinct(postings, "field", "term", "terms")


def approx_distinct_actors_per_genre(spark: SparkSession, root: str) -> DataFrame:
    docs = read_index(spark, root)
    pairs = (docs.select(F.explode(F.array_distinct(F.array_compact("genres"))).alias("genre"),
                         F.col("actors")["id"].alias("actor_ids"))
             .select("genre", F.explode("actor_ids").alias("actor_id")))
    return SK.approx_distinct(pairs, "genre", "actor_id", "actors")


def approx_top_actors(spark: SparkSession, root: str) -> DataFrame:
    docs = read_index(spark, root).select(F.col("actors")["id"].alias("actor_ids"))
    return SK.heavy_hitters(docs, "actor_ids", eps=0.001).select(
        F.col("key").alias("actor_id"), F.col("est").cast("bigint").alias("est"))


def export_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return CR.export_lag_profile(read_updates(spark, root))
