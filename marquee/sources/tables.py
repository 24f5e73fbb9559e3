"""Read the catalogue tables with their declared schemas.

All readers take the folder that holds ``<name>.parquet`` files.  Declaring the
schema (instead of inferring it) keeps the plan stable and lets Catalyst push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Catalog:
    """The five relational tables a film document is built from."""
    film_work: DataFrame
    genre: DataFrame
    genre_film_work: DataFrame
    person: DataFrame
    person_film_work: DataFrame

    def with_films(self, film_work: DataFrame) -> "Catalog":
        """The same catalogue with another root table (e.g. change exports)."""
        return Catalog(film_work, self.genre, self.genre_film_work, self.person, self.person_film_work)


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(
        film_work=read_table(spark, root, "film_work", S.FILM_WORK),
        genre=read_table(spark, root, "genre", S.GENRE),
        genre_film_work=read_table(spark, root, "genre_film_work", S.GENRE_FILM_WORK),
        person=read_table(spark, root, "person", S.PERSON),
        person_film_work=read_table(spark, root, "person_film_work", S.PERSON_FILM_WORK),
    )


def read_index(spark: SparkSession, root: str, name: str = "movies_index") -> DataFrame:
    """A document collection stored as Parquet, with the strict document schema."""
    return read_table(spark, root, name, S.DOCUMENT)


def read_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "film_work_updates", S.FILM_WORK_UPDATES)


def read_catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue_changes", S.CATALOGUE_CHANGES)


def read_bulk_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bulk_lines", S.BULK_LINES)


def read_search_queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_queries", S.SEARCH_QUERIES)


def read_state_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_entries", S.STATE_ENTRIES)


# Disjoint, exhaustive ranges on the first character of a text key: balanced for
# lower-case UUID/hex ids, correct (if less balanced) for any other text.
HEX_SPLITS = tuple("123456789abcdef")


def key_range_predicates(column: str, splits=HEX_SPLITS, quote: str = '"',
                         as_text: str = "CAST({c} AS VARCHAR(128))") -> list[str]:
    """WHERE clauses splitting a table by its key's text; the key is cast to text
    so uuid (and CLOB) keys compare as strings."""
    c = as_text.format(c=f"{quote}{column}{quote}")
    preds = [f"{c} < '{splits[0]}'"]
    preds += [f"{c} >= '{a}' AND {c} < '{b}'" for a, b in zip(splits, splits[1:])]
    preds += [f"{c} >= '{splits[-1]}'", f"{quote}{column}{quote} IS NULL"]
    return preds


SAMPLED_KEYS = 10_000


def balanced_predicates(spark: SparkSession, url: str, table: str, key: str, ranges: int,
                        properties: dict | None = None, sample: str = "") -> list[str]:
    """WHERE clauses splitting a table into about ``ranges`` parts of even size, however its keys
    are spread.  They compare the key as it is, so an index on it serves them.

    The borders come from at most ``SAMPLED_KEYS`` random keys, and the database itself puts them
    in order, whatever its collation.  ``sample`` follows the table's name where keys are read,
    e.g. ``TABLESAMPLE SYSTEM (1)``; without it all keys are."""
    column, props = f'"{key}"', properties or {}
    keys = spark.read.jdbc(url, f"(SELECT {column} FROM {table} {sample} WHERE {column} IS NOT NULL) k", properties=props)
    drawn = sorted(r[0] for r in keys.orderBy(F.rand(7)).limit(SAMPLED_KEYS).select(F.col(key).cast("string")).collect())
    borders = {drawn[len(drawn) * i // ranges] for i in range(1, ranges)} if drawn else set()
    if not borders:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    literal = {b: "'" + b.replace("'", "''") + "'" for b in borders}
    some = f"(SELECT DISTINCT {column} FROM {table} WHERE {column} IN ({', '.join(literal.values())}))"
    placed = spark.read.jdbc(url, f'(SELECT a.{column}, COUNT(*) AS "place" FROM {some} a JOIN {some} b ON b.{column} <= a.{column} '
                                  f"GROUP BY a.{column}) p", properties=props)
    order = [literal[r[0]] for r in placed.select(F.col(key).cast("string"), "place").orderBy("place").collect()]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(order, order[1:])]
    return [f"{column} < {order[0]}", *between, f"{column} >= {order[-1]}", f"{column} IS NULL"]


JDBC_KEYS = {"film_work": "id", "genre": "id", "genre_film_work": "film_work_id", "person": "id",
             "person_film_work": "film_work_id"}
CATALOG_DDL = {"film_work": S.FILM_WORK, "genre": S.GENRE, "genre_film_work": S.GENRE_FILM_WORK,
               "person": S.PERSON, "person_film_work": S.PERSON_FILM_WORK}


def read_jdbc_table(spark: SparkSession, url: str, table: str, ddl: str, key: str,
                    properties: dict | None = None, prefix: str = "", fetchsize: int = 100,
                    ranges: int | None = None, sample: str = "") -> DataFrame:
    """One catalogue table over JDBC, read in parallel by key ranges, cast to its
    declared schema.  Filters on the result (e.g. the sync cursor) are pushed
    into the database query.  With ``ranges`` the parts are of even size
    (``balanced_predicates``); without, they go by the key's first character, which suits
    key types that the database can't compare."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    parts = (key_range_predicates(key) if ranges is None
             else balanced_predicates(spark, url, prefix + table, key, ranges, props, sample))
    df = spark.read.jdbc(url, prefix + table, predicates=parts, properties=props)
    fields = [f.strip().split()[0] for f in ddl.split(",")]
    types = [f.strip().split()[1] for f in ddl.split(",")]
    return df.select(*[df[c].cast(t).alias(c) for c, t in zip(fields, types)])


def read_catalog_jdbc(spark: SparkSession, url: str, properties: dict | None = None,
                      prefix: str = "", fetchsize: int = 100, ranges: int | None = None, sample: str = "") -> Catalog:
    """The five catalogue tables from a database (e.g. ``prefix='content.'``)."""
    t = {name: read_jdbc_table(spark, url, name, ddl, JDBC_KEYS[name], properties, prefix, fetchsize, ranges, sample)
         for name, ddl in CATALOG_DDL.items()}
    return Catalog(t["film_work"], t["genre"], t["genre_film_work"], t["person"], t["person_film_work"])
