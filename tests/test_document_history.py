"""The history at every instant against a fresh build of the catalogue as it was then.
All rows are made up."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.operators import changes as CH
from marquee.operators import documents as D
from marquee.operators import history as H
from marquee.sources.tables import read_catalog
from tests.catalogue import write_catalogue
from tests.test_catalogue_changes import COLUMNS, FIRST, change


def test_history_restores_every_moment(spark, scratch):
    catalog = read_catalog(spark, write_catalogue(spark, scratch))
    start = datetime(2024, 3, 1)
    rows = FIRST + [change("person", "upsert", person="p2", name="Bo Camp"), change("person", "delete", person="p2"),
                    change("genre", "upsert", genre="g9", name="Noir"), change("person", "upsert", person="p2", name="Bo Camp")]
    found = [r | {"change_id": i, "changed_at": start + timedelta(hours=i // 2)} for i, r in enumerate(rows)]
    log, _ = CH.split_log(spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in found], S.CATALOGUE_CHANGES))

    def export(film, title, rating, modified, hour):
        return film, title, None, rating, "movie", None, modified and datetime(2024, 3, modified), start + timedelta(hours=hour)

    updates = spark.createDataFrame([
        export("f1", "Camp", 1.0, 2, 2), export("f1", "Older", 1.0, 1, 2), export("f1", "Hidden", 1.0, None, 4), export("f1", "Camp", 1.0, 3, 5),
        export("f2", "Gone", 1.0, 3, 6), export("f3", "Odd", float("nan"), 3, 7), export("f6", "New", 2.0, 3, 3), export("f6", "New", 2.0, 4, 8),
    ], S.FILM_WORK_UPDATES)
    H.document_history(catalog, updates, log).write.parquet(f"{scratch}/history")
    history = spark.read.parquet(f"{scratch}/history")
    assert [(r.valid_from, r.valid_to) for r in history.where("id = 'f6'").collect()] == [(start + timedelta(hours=3), None)]

    for hour in (-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9):
        now = F.lit(start + timedelta(hours=hour))
        films = catalog.film_work.withColumn("exported_at", F.lit(datetime(2000, 1, 1))).unionByName(updates.where(F.col("exported_at") <= now))
        newest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("exported_at"), F.desc("modified")))
        films = films.withColumn("n", newest).where("n = 1").drop("n", "exported_at")
        then = CH.replay(catalog.with_films(films), log.where(F.col("changed_at") <= now))
        want = {r.id: r for r in D.build_documents(then).collect()}
        got = H.as_of(history, now).collect()
        assert len(got) == len(want) and {r.id: r for r in got} == want, hour
