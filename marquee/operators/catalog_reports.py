"""Reports over the relational catalogue and its change exports: dangling and
duplicate links, role usage, shared names, multi-role credits, latest versions
and late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.functions import columns as C
from marquee.operators.ordering import prefix_max_before
from marquee.sources.tables import Catalog

KEPT_ROLES = tuple(S.ROLE_FIELDS)


def dangling_links(catalog: Catalog) -> DataFrame:
    """Link rows whose film, genre or person does not exist, per distinct
    (bridge, film, ref) with the number of input rows behind it."""
    films = catalog.film_work.select(C.pack_id(F.col("id")).alias("__fid"), F.lit(True).alias("__film_ok"))

    def branch(links: DataFrame, ref_col: str, refs: DataFrame, bridge: str) -> DataFrame:
        # Dealt by film, links are counted and joined with the films in one shuffle.
        packed = links.select(C.pack_id(F.col("film_work_id")).alias("film_work_id"), C.pack_id(F.col(ref_col)).alias("ref_id"))
        counted = packed.repartition("film_work_id").groupBy("film_work_id", "ref_id").agg(F.count(F.lit(1)).alias("rows"))
        r = refs.select(C.pack_id(F.col("id")).alias("__rid"), F.lit(True).alias("__ref_ok"))
        j = (counted.join(films, counted["film_work_id"] == films["__fid"], "left")
             .join(r, F.col("ref_id") == r["__rid"], "left"))
        missing = (F.when(F.col("__film_ok").isNull() & F.col("__ref_ok").isNull(), F.lit("both"))
                   .when(F.col("__film_ok").isNull(), F.lit("film"))
                   .when(F.col("__ref_ok").isNull(), F.lit("ref")))
        ids = [C.unpack_id(F.col(c)).alias(c) for c in ("film_work_id", "ref_id")]
        return (j.select(F.lit(bridge).alias("bridge"), *ids, missing.alias("missing"), "rows")
                .where(F.col("missing").isNotNull()))

    return (branch(catalog.genre_film_work, "genre_id", catalog.genre, "genre_film_work")
            .unionByName(branch(catalog.person_film_work, "person_id", catalog.person, "person_film_work")))


def duplicate_links(genre_film_work: DataFrame, person_film_work: DataFrame) -> DataFrame:
    """Bridge rows that occur more than once, with their number of copies."""
    g = genre_film_work.select(F.lit("genre_film_work").alias("bridge"), "film_work_id",
                               F.col("genre_id").alias("ref_id"), F.lit(None).cast("string").alias("role"))
    p = person_film_work.select(F.lit("person_film_work").alias("bridge"), "film_work_id",
                                F.col("person_id").alias("ref_id"), "role")
    return (g.unionByName(p).groupBy("bridge", "film_work_id", "ref_id", "role")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def role_usage(person_film_work: DataFrame) -> DataFrame:
    """Links and films per role value; ``kept`` marks the roles documents keep."""
    return (person_film_work.groupBy("role")
            .agg(F.count(F.lit(1)).alias("links"), F.countDistinct("film_work_id").alias("films"))
            .withColumn("kept", F.coalesce(F.col("role").isin(*KEPT_ROLES), F.lit(False))))


def shared_person_names(person: DataFrame) -> DataFrame:
    """Full names held by two or more person ids, with those ids in binary order."""
    return (person.where(F.col("full_name").isNotNull())
            .groupBy("full_name")
            .agg(F.countDistinct("id").alias("persons"), F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.col("persons") >= 2))


def multi_role_credits(person_film_work: DataFrame, person: DataFrame) -> DataFrame:
    """(film, person) pairs credited in two or more kept roles."""
    p = person.select(F.col("id").alias("person_id"))
    return (person_film_work.where(F.col("role").isin(*KEPT_ROLES))
            .select("film_work_id", "person_id", "role").distinct()
            .join(p, "person_id", "left_semi")
            .groupBy("film_work_id", "person_id")
            .agg(F.array_sort(F.collect_list("role")).alias("roles"))
            .where(F.size("roles") >= 2))


# Versions of one film order by modified, then exported_at; rows still tied are
# ordered by their remaining columns so every job picks the same one.
VERSION_ORDER = ("modified", "exported_at", "title", "description", "rating", "type", "created")


def version_order():
    return F.when(F.col("modified").isNotNull(), F.struct(*VERSION_ORDER))


def latest_versions(updates: DataFrame) -> DataFrame:
    """Newest exported version of each film: greatest modified, then latest
    exported_at; ``versions`` counts all of the film's export rows."""
    order = version_order()
    row = F.struct(*[F.col(c) for c in S.FILM_COLUMNS + ("exported_at",)])
    agg = (updates.groupBy("id")
           .agg(F.max_by(row, order).alias("v"), F.max(order).alias("__o"), F.count(F.lit(1)).alias("versions"))
           .where(F.col("__o").isNotNull()))
    return agg.select(*[F.col("v")[c].alias(c) for c in S.FILM_COLUMNS + ("exported_at",)], "versions")


def late_changes(updates: DataFrame) -> DataFrame:
    """Export rows a strict cursor would miss: their modified is at or below the
    greatest modified already exported in a strictly earlier export instant."""
    dated = updates.where(F.col("modified").isNotNull())
    before = prefix_max_before(dated, "exported_at", "modified", "__seen")
    j = dated.join(before, "exported_at")
    return (j.where(F.col("__seen").isNotNull() & (F.col("modified") <= F.col("__seen")))
            .select("id", "modified", "exported_at",
                    F.expr("(unix_micros(__seen) - unix_micros(modified)) div 1000000")
                    .cast("bigint").alias("behind_seconds")))


def export_lag_profile(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per export day: rows with a modified time, and the lag from change to
    export in seconds (median, 95th percentile, maximum), plus how many rows a
    strict cursor would miss.  Sizes a cursor lookback: a lookback of the
    largest ``max_behind_seconds`` catches every late row seen so far."""
    dated = updates.where(F.col("modified").isNotNull())
    lag = F.expr("(unix_micros(exported_at) - unix_micros(modified)) div 1000000")
    late = late_changes(updates).groupBy(C.utc_day(F.col("exported_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("behind_seconds").alias("max_behind_seconds"))
    per_day = (dated.select(C.utc_day(F.col("exported_at")).alias("day"), lag.alias("lag"))
               .groupBy("day")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_seconds"),
                    F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_seconds"),
                    F.max("lag").alias("max_lag_seconds")))
    return (per_day.join(late, "day", "left")
            .select("day", "rows", "p50_lag_seconds", "p95_lag_seconds", "max_lag_seconds",
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows"), "max_behind_seconds"))
