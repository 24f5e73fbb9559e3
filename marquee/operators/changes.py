"""Replay a change log of people, genres, links and deleted films over the catalogue.

Only the last change of each row matters, so the log is reduced to one change per key before it
meets a table: the table's rows with a changed key go, and what was set last is added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import Catalog

UPSERT, DELETE = "upsert", "delete"
# The ids that a change of each table needs.
REQUIRED = {
    "person": ["person_id"],
    "genre": ["genre_id"],
    "genre_film_work": ["film_work_id", "genre_id"],
    "person_film_work": ["film_work_id", "person_id"],
    "film_work": ["film_work_id"],
}


def reject_reason() -> Column:
    """Why a log row can't be applied (null: it can)."""
    table, operation = F.col("table_name"), F.col("operation")
    missing = reduce(Column.__or__, [(table == t) & reduce(Column.__or__, [F.col(c).isNull() for c in ids]) for t, ids in REQUIRED.items()])
    known = F.coalesce(operation.isin(UPSERT, DELETE), F.lit(False)) & ~((table == "film_work") & (operation == UPSERT))
    return (F.when(~F.coalesce(table.isin(*REQUIRED), F.lit(False)), "unknown_table")
            .when(~known, "unknown_operation").when(missing, "missing_id"))


def split_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log rows that can be applied, and the others with a ``reason``."""
    judged = log.withColumn("reason", reject_reason())
    return judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")


def last_changes(log: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """The last change of each row of ``table``: its ``keys``, ``operation`` and ``name``."""
    last = log.where(F.col("table_name") == table).groupBy(*keys).agg(F.max(F.struct("change_id", "operation", "name")).alias("last"))
    return last.select(*keys, "last.operation", "last.name")


def altered(rows: DataFrame, changes: DataFrame, keys: dict[str, str], name: str | None = None) -> DataFrame:
    """``rows`` after ``changes``.  ``keys`` maps the columns of ``rows`` to those of the log, and
    ``name`` is the column that an upsert sets.  Null keys equal each other."""
    same = reduce(Column.__and__, [rows[c].eqNullSafe(changes[k]) for c, k in keys.items()])
    added = changes.where(F.col("operation") == UPSERT).select(*[F.col(k).alias(c) for c, k in keys.items()], *([F.col("name").alias(name)] if name else []))
    return rows.join(changes, same, "left_anti").unionByName(added)


def deleted_films(log: DataFrame) -> DataFrame:
    return log.where((F.col("table_name") == "film_work") & (F.col("operation") == DELETE)).select(F.col("film_work_id").alias("id")).distinct()


def replay(catalog: Catalog, log: DataFrame) -> Catalog:
    """The catalogue after all changes of ``log`` (rows that can be applied) in the order of
    ``change_id``.  A deleted film does not come back."""
    credit = ["film_work_id", "person_id", "role"]
    link = ["film_work_id", "genre_id"]
    return Catalog(
        film_work=catalog.film_work.join(deleted_films(log), "id", "left_anti"),
        genre=altered(catalog.genre, last_changes(log, "genre", ["genre_id"]), {"id": "genre_id"}, "name"),
        genre_film_work=altered(catalog.genre_film_work, last_changes(log, "genre_film_work", link), {c: c for c in link}),
        person=altered(catalog.person, last_changes(log, "person", ["person_id"]), {"id": "person_id"}, "full_name"),
        person_film_work=altered(catalog.person_film_work, last_changes(log, "person_film_work", credit), {c: c for c in credit}),
    )


def touched_films(before: Catalog, log: DataFrame) -> DataFrame:
    """The ids of films that a log row names, or that are linked in ``before`` to a person or
    genre that one names."""
    named = log.select(F.col("film_work_id").alias("id"))
    people = before.person_film_work.join(log.select("person_id").distinct(), "person_id", "left_semi")
    genres = before.genre_film_work.join(log.select("genre_id").distinct(), "genre_id", "left_semi")
    linked = people.select("film_work_id").union(genres.select("film_work_id"))
    return named.union(linked).where("id IS NOT NULL").distinct()
