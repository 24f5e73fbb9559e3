"""A small hand-written film catalogue with the awkward cases of real data:
duplicate links, a genre name shared by two ids, dangling links, a null person
name, unknown, wrong-case and null roles, empty and one-space titles, a
placeholder description and an undated film.  All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

from marquee import schema as S


def ts(day: int) -> datetime:
    return datetime(2024, 1, day)


FILMS = [
    ("f1", "Summer Camp", "Camping by the lake", 8.6, "movie", ts(1), ts(1)),
    ("f2", None, None, None, "movie", ts(2), ts(2)),
    ("f3", "", "N/A", 0.0, "movie", ts(2), ts(2)),
    ("f4", " ", "A damp cave", 5.0, "movie", ts(3), ts(3)),
    ("f5", "Undated", "Never synced", 7.0, "movie", None, None),
]
GENRES = [("g1", "Drama"), ("g2", "Comedy"), ("g3", "Drama")]
GENRE_LINKS = [("f1", "g1"), ("f1", "g2"), ("f1", "g3"), ("f3", "g1"), ("f3", "g9"), ("f4", "g2")]
PERSONS = [("p1", "Ann Lake"), ("p2", "Bo Camp"), ("p3", "Bo Camp"), ("p4", None), ("p5", "Ann Stone")]
PERSON_LINKS = [
    ("f1", "p1", "director"), ("f1", "p1", "writer"), ("f1", "p2", "actor"), ("f1", "p2", "actor"),
    ("f1", "p3", "actor"), ("f3", "p4", "actor"), ("f3", "p9", "actor"), ("f3", "p1", "producer"),
    ("f3", "p2", "Actor"), ("f3", "p3", None), ("f4", "p5", "actor"), ("f4", "p2", "actor"),
]


def write_catalogue(spark, folder: str, index_rows=None) -> str:
    tables = {
        "film_work": (FILMS, S.FILM_WORK),
        "genre": (GENRES, S.GENRE),
        "genre_film_work": (GENRE_LINKS, S.GENRE_FILM_WORK),
        "person": (PERSONS, S.PERSON),
        "person_film_work": (PERSON_LINKS, S.PERSON_FILM_WORK),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame(index_rows or [], S.DOCUMENT).coalesce(1).write.parquet(
        os.path.join(folder, "movies_index.parquet"))
    return folder
