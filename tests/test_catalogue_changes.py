"""A change log over the small catalogue, row by row.  All rows are made up."""

from datetime import datetime

from marquee import schema as S
from marquee.plans import changes as PC
from marquee.plans.documents import build_movie_documents
from marquee.sources import files
from marquee.sources.store import CollectionStore
from marquee.sources.tables import read_catalog, table_path
from tests.catalogue import write_catalogue

COLUMNS = [c.split()[0] for c in S.CATALOGUE_CHANGES.split(", ")]


def log(spark, rows):
    found = [dict(row, change_id=i, changed_at=datetime(2024, 2, 1)) for i, row in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in found], S.CATALOGUE_CHANGES).repartition(3)


def change(table, operation, film=None, genre=None, person=None, role=None, name=None):
    return {"table_name": table, "operation": operation, "film_work_id": film, "genre_id": genre, "person_id": person, "role": role, "name": name}


FIRST = [
    change("person", "upsert", person="p1", name="Ann Lake-Hill"),
    change("genre", "delete", genre="g2"),
    change("genre", "upsert", genre="g2", name="Farce"),
    change("person_film_work", "delete", film="f1", person="p2", role="actor"),
    change("person_film_work", "upsert", film="f4", person="p6", role="director"),
    change("person", "upsert", person="p6", name="New Face"),
    change("person_film_work", "delete", film="f3", person="p3"),
    change("film_work", "delete", film="f2"),
    change("film_work", "delete", film="gone"),
    change("genre_film_work", "upsert", film="f2", genre="g1"),
    change("PERSON", "delete", person="p5"),
    change("person", "Delete", person="p5"),
    change("person_film_work", "delete", film="f4", role="actor"),
    change("film_work", "upsert", film="f4"),
    change(None, None),
]


def test_only_touched_films_change_and_a_second_pass_goes_on(spark, scratch):
    built = build_movie_documents(spark, write_catalogue(spark, f"{scratch}/built")).collect()
    stale = [r.asDict() | {"description": "old"} for r in built] + [built[0].asDict() | {"id": "gone"}, built[0].asDict() | {"id": "other"}]
    root = write_catalogue(spark, f"{scratch}/tables", [tuple(r[f] for f in S.DOCUMENT_FIELDS) for r in stale])
    catalog, store = read_catalog(spark, root), CollectionStore(spark, f"{scratch}/collection")
    store.adopt(table_path(root, "movies_index"))
    docs = {r.id: r for r in PC.apply_changes(catalog, log(spark, FIRST), store, f"{scratch}/runs").collect()}
    assert sorted(docs) == ["f1", "f3", "f4", "other"] and docs["other"].description == built[0].description
    assert docs["f1"].genres == ["Drama", "Farce"] and docs["f4"].genres == ["Farce"]
    assert docs["f1"].directors_names == ["Ann Lake-Hill"] and docs["f1"].actors_names == ["Bo Camp"] and [a.id for a in docs["f1"].actors] == ["p3"]
    assert docs["f4"].directors_names == ["New Face"] and docs["f4"].actors_names == ["Bo Camp", "Ann Stone"]
    assert store.cursor(PC.STATE_KEY) == str(len(FIRST))
    folder = f"{scratch}/runs/{files.list_names(spark, f'{scratch}/runs')[0]}"
    reasons = {r.change_id: r.reason for r in spark.read.parquet(f"{folder}/rejected_changes").collect()}
    assert reasons == {11: "unknown_table", 12: "unknown_operation", 13: "missing_id", 14: "unknown_operation", 15: "unknown_table"}

    commits = store.log().count()
    again = PC.apply_changes(catalog, log(spark, FIRST), store, f"{scratch}/runs")
    assert {r.id: r for r in again.collect()} == docs and store.log().count() == commits

    more = FIRST + [change("person", "delete", person="p6"), change("genre_film_work", "upsert", film="f2", genre="g8")]
    later = {r.id: r for r in PC.apply_changes(catalog, log(spark, more), store, f"{scratch}/runs").collect()}
    assert sorted(later) == sorted(docs) and later["f4"].directors == [] and later["f1"] == docs["f1"]
    written = spark.read.parquet(store.last_commit()["data_path"])
    assert [r.id for r in written.collect()] == ["f4"]
