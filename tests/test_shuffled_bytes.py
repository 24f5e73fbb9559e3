"""Credits, the largest table, are shuffled as seldom and as small as the job allows."""

import pytest
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.functions import columns as C
from marquee.operators import catalog_reports as CR
from marquee.operators import changes as CH
from marquee.operators import documents as D
from marquee.operators import history as H
from marquee.operators import postings as PO
from marquee.sources.tables import read_catalog, table_path
from tests.catalogue import FILMS, write_catalogue


@pytest.fixture()
def catalog(spark, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    yield read_catalog(spark, write_catalogue(spark, scratch))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_ids_keep_any_text(spark):
    uuid = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"
    texts = [uuid, uuid.upper(), uuid[:-1], uuid + "\n", "", " ", "p1", "x" * 15, "x" * 16, "x" * 17, "ключ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").withColumn("packed", C.pack_id(F.col("id")))
    found = rows.select("id", "packed", C.unpack_id(F.col("packed")).alias("back")).collect()
    assert [r["back"] for r in found] == texts
    assert len({bytes(r["packed"]) for r in found if r["packed"] is not None}) == len(texts) - 1
    assert len(found[0]["packed"]) == 17


def test_a_full_build_does_not_look_for_its_links_first(catalog):
    assert "LeftSemi" not in plan(D.build_documents(catalog))


def test_links_are_counted_and_checked_in_one_shuffle(catalog):
    assert "Exchange hashpartitioning(film_work_id#" in plan(CR.dangling_links(catalog))
    assert ", ref_id#" not in "".join(line for line in plan(CR.dangling_links(catalog)).splitlines() if "Exchange hash" in line)


@pytest.fixture()
def root(spark, scratch):
    """The catalogue with one export of its first film.  The rows are made up."""
    write_catalogue(spark, scratch)
    spark.createDataFrame([(*FILMS[0], FILMS[0][6])], S.FILM_WORK_UPDATES).write.parquet(table_path(scratch, "film_work_updates"))
    return scratch


def fail_if_staged(*_):
    pytest.fail("documents are written to a staging folder first")


def test_field_totals_shuffle_no_ids(spark):
    rows = [("title", "a", "d1", None, 2, 3), ("title", "b", "d1", None, 1, 3), ("title", "a", "d2", None, 3, 3), ("title", "a", "d3", None, 1, 1),
            ("actors.name", "a", "d1", 0, 1, 1), ("actors.name", "a", "d1", 1, 1, 1), ("genres", "x", "d1", None, 1, 1), ("genres", "y", "d1", None, 1, 1)]
    totals = PO.field_totals(spark.createDataFrame(rows, "field string, term string, id string, elem int, tf int, dl int"))
    assert {tuple(r) for r in totals.collect()} == {("title", 3, 7), ("actors.name", 2, 2), ("genres", 1, 1)}
    assert "elem" not in "".join(line for line in plan(totals).splitlines() if "Exchange" in line)


def test_history_shuffles_packed_ids(catalog, spark):
    log = spark.createDataFrame([], S.CATALOGUE_CHANGES)
    history = H.document_history(catalog, spark.createDataFrame([], S.FILM_WORK_UPDATES), CH.split_log(log)[0])
    assert "unhex" in plan(history)
