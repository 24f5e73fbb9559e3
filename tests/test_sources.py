"""The catalogue read over JDBC (an in-memory Derby database, no server) gives
the same documents as the Parquet tables; strict layouts are enforced."""

import os

import pytest
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.operators import documents as D
from marquee.plans import bulk as PB
from marquee.sources.store import CollectionStore
from marquee.sources.tables import (balanced_predicates, key_range_predicates, read_catalog, read_catalog_jdbc,
                                    read_jdbc_table, table_path)
from tests.compare import spark_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
TABLES = ("film_work", "genre", "genre_film_work", "person", "person_film_work")


def test_jdbc_catalog_builds_same_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    url = "jdbc:derby:memory:catalogue;create=true"
    parquet = read_catalog(spark, root)
    for name in TABLES:
        getattr(parquet, name).write.jdbc(url, name, mode="overwrite", properties=DERBY)
    jdbc = read_catalog_jdbc(spark, url, DERBY)
    assert jdbc.film_work.rdd.getNumPartitions() == len(key_range_predicates("id"))
    cursor = F.lit("2024-01-01T00:00:00+00:00").cast("timestamp")
    a = D.build_documents(jdbc, cursor)
    b = D.build_documents(parquet, cursor)
    assert a.count() > 0
    assert spark_rows(a) == spark_rows(b)


def test_key_ranges_are_disjoint_and_cover(spark):
    df = spark.createDataFrame([(k,) for k in ["0a", "1", "9z", "a", "ff", "g", "Z", "", None]], "id string")
    df.createOrReplaceTempView("keys")
    hits = [spark.sql(f"SELECT count(*) FROM keys WHERE {p}").collect()[0][0]
            for p in key_range_predicates("id", quote="`", as_text="CAST({c} AS STRING)")]
    assert sum(hits) == df.count()


def test_balanced_ranges_of_skewed_keys(spark):
    """Made-up keys: most start alike, some are repeated, one has a quote."""
    url = "jdbc:derby:memory:skewed;create=true"
    keys = [f"aaaa-{i:04}" for i in range(900)] + ["b'c"] * 60 + ["Z", "é"]
    rows = spark.createDataFrame([(k, "x") for k in keys], "id string, name string")
    rows.write.option("createTableColumnTypes", "id VARCHAR(64), name VARCHAR(64)").jdbc(url, "genre", mode="overwrite", properties=DERBY)
    read = read_jdbc_table(spark, url, "genre", S.GENRE, "id", DERBY, ranges=8)
    assert sorted(r.id for r in read.collect()) == sorted(keys)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 8 and max(sizes) < 2 * len(keys) / 8
    assert not any("CAST" in p for p in balanced_predicates(spark, url, "genre", "id", 8, DERBY))
    rows.limit(0).write.option("createTableColumnTypes", "id VARCHAR(64), name VARCHAR(64)").jdbc(url, "bare", mode="overwrite", properties=DERBY)
    assert read_jdbc_table(spark, url, "bare", S.GENRE, "id", DERBY, ranges=8).count() == 0


def test_strict_layout_is_enforced(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(table_path(root, "movies_index"))
    store = CollectionStore(spark, f"{scratch}/c")
    with pytest.raises(S.SchemaMismatch):
        store.commit(docs.withColumn("rank", F.lit(1)))
    with pytest.raises(S.SchemaMismatch):
        store.commit(docs.withColumn("imdb_rating", F.col("imdb_rating").cast("string")))
    store.commit(docs)
    assert store.current().count() == docs.count()
    created = PB.create_collection(spark, f"{scratch}/new")
    assert created.count() == 0 and S.same_layout(created.schema)
    assert PB.create_collection(spark, f"{scratch}/new").count() == 0
