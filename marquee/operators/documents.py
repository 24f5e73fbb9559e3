"""Denormalize the catalogue into one nested search document per film.

Plan shape: each many-to-many branch is aggregated to one row per film *before*
it meets the root table, so a film never expands to genres x persons rows.  Unless most
films are built, both branches are restricted to them with a semi join first, which
keeps an incremental pass proportional to the changes.  All per-film work is
`collect_set` + higher-order array functions, i.e. JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schema as S
from marquee.functions import columns as C
from marquee.sources.tables import Catalog

KEPT_ROLES = tuple(S.ROLE_FIELDS)


def changed_films(films: DataFrame, cursor: Column | None = None) -> DataFrame:
    """Films whose ``modified`` is strictly later than the cursor.  A null
    ``modified`` never passes, so undated films are not selected even by the
    minimum cursor.  The filter is a plain comparison and reaches the scan."""
    cur = C.min_cursor() if cursor is None else cursor
    return films.where(F.col("modified").isNotNull() & (F.col("modified") > cur))


def _links(links: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``links`` by ``film``, the packed id, of the films in ``ids`` (None: all)."""
    packed = links.withColumn("film", C.pack_id(F.col("film_work_id"))).drop("film_work_id")
    return packed if ids is None else packed.join(ids.select(C.pack_id(F.col("id")).alias("film")), "film", "left_semi")


def _with_branch(films: DataFrame, branch: DataFrame) -> DataFrame:
    """``films`` with what ``branch`` has by ``film``."""
    return films.withColumn("film", C.pack_id(F.col("id"))).join(branch, "film", "left").drop("film")


def genres_by_film(catalog: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """(film, genres): distinct non-null genre names in binary order.
    Dangling links find no genre and add nothing; two ids with one name give one
    entry."""
    links = _links(catalog.genre_film_work, ids)
    g = catalog.genre.select(F.col("id").alias("genre_id"), F.col("name"))
    return (links.join(g, "genre_id")
            .where(F.col("name").isNotNull())
            .groupBy("film")
            .agg(F.array_sort(F.collect_set("name")).alias("genres")))


def credits_by_film(catalog: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """(film, persons): distinct credits (id, name, role, known), sorted by id,
    name, role (nulls first).  Names and roles are kept as they are; one person in two
    roles gives two entries.  Credits of missing persons stay, as not known, so that
    documents and rejects come from one read of the credits."""
    links = _links(catalog.person_film_work.withColumn("person_id", C.pack_id(F.col("person_id"))), ids)
    p = catalog.person.select(C.pack_id(F.col("id")).alias("person_id"), F.col("full_name"), F.lit(True).alias("known"))
    entry = F.struct(F.col("person_id").alias("id"), F.col("full_name").alias("name"), F.col("role"),
                     F.coalesce("known", F.lit(False)).alias("known"))
    return (links.join(p, "person_id", "left")
            .groupBy("film")
            .agg(F.collect_set(entry).alias("persons"))
            .withColumn("persons", F.array_sort(F.transform("persons", lambda e: e.withField("id", C.unpack_id(e["id"]))))))


def film_genres(catalog: Catalog) -> DataFrame:
    """Every film row with its genre names, [] when it has none."""
    g = genres_by_film(catalog)
    return (_with_branch(catalog.film_work.select("id"), g)
            .select("id", C.default_array(F.col("genres"), T.StringType()).alias("genres")))


def film_members(catalog: Catalog) -> DataFrame:
    """Every film row with its distinct credited people, [] when none."""
    m = credits_by_film(catalog)
    members = F.transform(F.filter("persons", lambda p: p["known"]), lambda p: F.struct(p["id"], p["name"], p["role"]))
    return (_with_branch(catalog.film_work.select("id"), m)
            .select("id", C.default_array(members.cast(T.ArrayType(S.PERSON_ENTRY)), S.PERSON_ENTRY).alias("persons")))


def _role_members(persons: Column, role: str) -> Column:
    kept = F.filter(persons, lambda p: p["id"].isNotNull() & p["name"].isNotNull() & (p["role"] == F.lit(role)))
    return F.transform(kept, lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name")))


def shape_documents(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Aggregated rows (film columns + genres + persons) to documents of the strict
    schema, followed by the columns ``keep`` as they are.  Members go to directors/actors/writers by exact role; the *_names
    lists run parallel to them."""
    persons = F.col("persons")
    cols = [
        F.col("id").cast("string").alias("id"),
        C.default_number(F.col("rating")).alias("imdb_rating"),
        C.default_array(F.col("genres"), T.StringType()).alias("genres"),
        C.default_title(F.col("title")).alias("title"),
        C.default_text(F.col("description")).alias("description"),
    ]
    for role, field in S.ROLE_FIELDS.items():
        cols.append(_role_members(persons, role).alias(field))
    out = staged.select(*cols, *keep)
    out = out.select("*", *[F.col(f)["name"].alias(f + "_names") for f in S.MEMBER_FIELDS])
    return conform(out, keep)


def conform(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast to the declared document schema (names, order, types, metadata), followed by the
    columns ``keep`` as they are."""
    return docs.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                         for f in S.DOCUMENT.fields], *keep)


def stage_films(catalog: Catalog, films: DataFrame, most: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Join the aggregated branches to the selected films, which keep their columns ``keep``.  Adds ``reason``: null
    for a loadable film, 'nan_rating' for one that must be rejected.  With ``most`` films
    selected, looking for their links first would cost more than it saves."""
    ids = None if most else films.select("id")
    g, m = genres_by_film(catalog, ids), credits_by_film(catalog, ids)
    persons = C.default_array(F.col("persons"), S.CREDIT)
    keyed = films.select(*S.FILM_COLUMNS, *keep).withColumn("film", C.pack_id(F.col("id")))
    return (keyed.join(g, "film", "left").join(m, "film", "left").drop("film")
            .withColumn("persons", persons)
            .withColumn("reason", F.when(F.isnan(F.col("rating")), F.lit("nan_rating"))))


def documents_from_stage(staged: DataFrame) -> DataFrame:
    return shape_documents(staged.where(F.col("reason").isNull()))


def film_rejects_from_stage(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNotNull()).select(
        F.col("id"), F.lit("film").alias("stage"), F.col("reason"), F.lit(None).cast("string").alias("ref"))


def build_documents(catalog: Catalog, cursor: Column | None = None) -> DataFrame:
    """Documents of every film changed after ``cursor`` (default: all dated films)."""
    return documents_from_stage(stage_films(catalog, changed_films(catalog.film_work, cursor), cursor is None))


def _refusal(credit: Column) -> Column:
    """Why a credit does not become a member: the first failing check (null: it does)."""
    return (F.when(~credit["known"], F.lit("dangling_person"))
            .when(credit["name"].isNull(), F.lit("null_name"))
            .when(credit["role"].isNull(), F.lit("null_role"))
            .when(~credit["role"].isin(*KEPT_ROLES), F.lit("unknown_role")))


# What ``judged_documents`` has besides the document.
JUDGED = ("modified", "reason", "refused")


def judged_documents(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The document of every staged film, also of those that must be rejected (with their
    ``reason``), and its ``refused`` credits.  So one table holds documents and rejects."""
    refused = F.array_distinct(F.transform(F.filter("persons", lambda c: _refusal(c).isNotNull()),
                                           lambda c: F.struct(_refusal(c).alias("reason"), c["id"].alias("ref"))))
    return shape_documents(staged.withColumn("refused", refused), (*JUDGED, *keep))


def accepted(judged: DataFrame) -> DataFrame:
    """The documents of ``judged_documents`` that can be loaded."""
    return judged.where(F.col("reason").isNull()).select(*S.DOCUMENT_FIELDS)


def rejects(judged: DataFrame) -> DataFrame:
    """The rejected films and credits of ``judged_documents``."""
    credits_ = judged.select("id", F.explode("refused").alias("r")).select("id", F.lit("person").alias("stage"), "r.reason", "r.ref")
    return film_rejects_from_stage(judged).unionByName(credits_).distinct()
