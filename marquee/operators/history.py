"""Every state that each film's document had while the catalogue changed.

Each row of the catalogue becomes the periods in which it was so: [since, until) in microseconds.
Joining periods where they overlap gives each film's people and genres over time, and its document
changes only where one of these periods begins or ends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.functions import columns as C
from marquee.operators import changes as CH
from marquee.operators import documents as D
from marquee.sources.tables import Catalog

START, END = -(2**63), 2**63 - 1  # before all changes, and for good


def periods(events: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``events`` (keys, ``since``, ``live``, more columns), each until the next one of its keys.
    Of several at one instant that with the greatest ``order`` counts.  Null keys are equal."""
    rest = [c for c in events.columns if c not in (*keys, "since", order)]
    last = events.groupBy(*keys, "since").agg(F.max(F.struct(order, *rest)).alias("e")).select(*keys, "since", "e.*")
    until = F.lead("since", 1, END).over(Window.partitionBy(*keys).orderBy("since"))
    return last.withColumn("until", until).where("live").drop("live", order)


def table_periods(rows: DataFrame, log: DataFrame, table: str, keys: dict[str, str], name: str | None = None) -> DataFrame:
    """The periods of a catalogue table's rows.  ``keys`` maps its columns to those of the log,
    and ``name`` is the column that an upsert sets."""
    dumped = rows.select(*keys, F.lit(START).alias("since"), F.lit(0).cast("bigint").alias("change_id"),
                         F.lit(True).alias("live"), *([name] if name else []))
    changed = log.where(F.col("table_name") == table).select(
        *[F.col(k).alias(c) for c, k in keys.items()], F.unix_micros("changed_at").alias("since"), "change_id",
        (F.col("operation") == CH.UPSERT).alias("live"), *([F.col("name").alias(name)] if name else []))
    return periods(dumped.unionByName(changed), list(keys), "change_id")


def film_periods(films: DataFrame, updates: DataFrame, log: DataFrame) -> DataFrame:
    """The periods of each film's row, up to its first deletion.  Of several exports at one
    instant the newest ``modified`` counts."""
    dumped = films.select(*S.FILM_COLUMNS, F.lit(START).alias("since"))
    exported = updates.select(*S.FILM_COLUMNS, F.unix_micros("exported_at").alias("since"))
    events = dumped.unionByName(exported).withColumns({"live": F.lit(True), "newest": F.col("modified")})
    deleted = (log.where((F.col("table_name") == "film_work") & (F.col("operation") == CH.DELETE))
               .groupBy(F.col("film_work_id").alias("id")).agg(F.min(F.unix_micros("changed_at")).alias("deleted")))
    until = F.least("until", "deleted")  # least() passes over nulls
    return (periods(events, ["id"], "newest").join(deleted, "id", "left")
            .withColumn("until", until).where("since < until").drop("deleted"))


def overlapping(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Pairs of rows with one ``key`` and the period in which both held."""
    both = a.join(b.withColumnsRenamed({"since": "since_b", "until": "until_b"}), key)
    return (both.withColumns({"since": F.greatest("since", "since_b"), "until": F.least("until", "until_b")})
            .drop("since_b", "until_b").where("since < until"))


def _held(moments: DataFrame, rows: DataFrame, value: str, name: str) -> DataFrame:
    """(id, at, name): the distinct values that held at each of a film's moments."""
    now = moments.join(rows, "id").where((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")))
    return now.groupBy("id", "at").agg(F.collect_set(value).alias(name))


def document_spans(states: DataFrame) -> DataFrame:
    """``states`` (documents with ``at`` and ``next``, their first instant and the one after the
    last) with adjoining equal ones joined, as ``valid_from`` and ``valid_to``."""
    of_film = Window.partitionBy("id").orderBy("at")
    document = F.struct(*S.DOCUMENT_FIELDS)
    same = F.lag(document).over(of_film).eqNullSafe(document) & (F.lag("next").over(of_film) == F.col("at"))
    marked = states.withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
    spans = (marked.withColumn("span", F.sum("begins").over(of_film)).groupBy("id", "span")
             .agg(F.first(document).alias("d"), F.min("at").alias("at"), F.max("next").alias("next")))
    return spans.select("d.*", F.when(F.col("at") > START, F.timestamp_micros("at")).alias("valid_from"),
                        F.when(F.col("next") < END, F.timestamp_micros("next")).alias("valid_to"))


def _packed(rows: DataFrame, *ids: str) -> DataFrame:
    return rows.withColumns({c: C.pack_id(F.col(c)) for c in ids})


def document_history(catalog: Catalog, updates: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each document and unbroken span in which it stayed the same; null bounds
    are open.  ``catalog`` is the catalogue as dumped, ``updates`` the film rows exported since,
    and ``log`` the accepted changes of the other tables.  Links are shuffled several times, so
    ids are packed until the documents are made."""
    catalog = Catalog(_packed(catalog.film_work, "id"), catalog.genre, _packed(catalog.genre_film_work, "film_work_id"),
                      _packed(catalog.person, "id"), _packed(catalog.person_film_work, "film_work_id", "person_id"))
    updates, log = _packed(updates, "id"), _packed(log, "film_work_id", "person_id")
    credit = {c: c for c in ("film_work_id", "person_id", "role")}
    link = {c: c for c in ("film_work_id", "genre_id")}
    people = table_periods(catalog.person, log, "person", {"id": "person_id"}, "full_name").withColumnRenamed("id", "person_id")
    genres = table_periods(catalog.genre, log, "genre", {"id": "genre_id"}, "name").withColumnRenamed("id", "genre_id")
    credits_ = table_periods(catalog.person_film_work, log, "person_film_work", credit).where(F.col("role").isin(*D.KEPT_ROLES))
    links = table_periods(catalog.genre_film_work, log, "genre_film_work", link)
    member = F.struct(F.col("person_id").alias("id"), F.col("full_name").alias("name"), "role")
    members = overlapping(credits_, people.where("full_name IS NOT NULL"), "person_id").select(
        F.col("film_work_id").alias("id"), member.alias("member"), "since", "until")
    named = overlapping(links, genres.where("name IS NOT NULL"), "genre_id").select(
        F.col("film_work_id").alias("id"), F.col("name").alias("genre"), "since", "until")

    films = film_periods(catalog.film_work, updates, log)
    dated = D.changed_films(films).where("rating IS NULL OR NOT isnan(rating)")
    bounds = reduce(DataFrame.union, [d.select("id", F.explode(F.array("since", "until")).alias("at")) for d in (films, members, named)])
    moments = bounds.distinct().withColumn("next", F.lead("at", 1, END).over(Window.partitionBy("id").orderBy("at")))
    states = moments.join(dated, "id").where((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))).drop("since", "until")
    whole = (states.join(_held(moments, members, "member", "persons"), ["id", "at"], "left")
             .join(_held(moments, named, "genre", "genres"), ["id", "at"], "left")
             .withColumns({"id": C.unpack_id(F.col("id")), "genres": F.array_sort("genres"), "persons": F.array_sort(F.transform(
                 F.coalesce("persons", F.array()), lambda m: m.withField("id", C.unpack_id(m["id"]))))}))
    return document_spans(D.shape_documents(whole, ("at", "next")))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The whole index as it was at ``instant``."""
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))
    return D.conform(history.where(held))
