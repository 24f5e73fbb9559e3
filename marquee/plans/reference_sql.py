"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant reads the input tables as views named after them and returns
what the job of the same name returns.  The test suite runs both and compares.
Jobs that depend on stemming, ranking scores or streaming have no entry here.
"""

from __future__ import annotations

import re

MIN_TS = "TIMESTAMPTZ '0001-01-01 00:00:00+00'"
ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
TOKEN_RE = r"[\p{L}\p{N}]+(?:['’.][\p{L}\p{N}]+)*"
TOKEN_RE_SQL = TOKEN_RE.replace("'", "''")
MEMBER_T = "STRUCT(id VARCHAR, name VARCHAR)"
PERSON_T = "STRUCT(id VARCHAR, name VARCHAR, role VARCHAR)"
ENGLISH_STOP = ("a an and are as at be but by for if in into is it no not of on or such that the their then "
                "there these they this to was will with").split()

GENRES_BY_FILM = """
  SELECT l.film_work_id AS id, list_sort(list(DISTINCT g.name)) AS genres
  FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
  WHERE g.name IS NOT NULL
  GROUP BY l.film_work_id"""

MEMBERS_BY_FILM = f"""
  SELECT id, list({{'id': pid, 'name': name, 'role': role}}::{PERSON_T}
                  ORDER BY pid, name NULLS FIRST, role NULLS FIRST) AS persons
  FROM (SELECT DISTINCT l.film_work_id AS id, p.id AS pid, p.full_name AS name, l.role
        FROM person_film_work l JOIN person p ON p.id = l.person_id)
  GROUP BY id"""


def documents_from(films: str) -> str:
    """Documents of the film rows selected by ``films`` (a query with the seven
    film columns); NaN-rated films are left out."""
    role = "[{{'id': x.id, 'name': x.name}}::{t} FOR x IN s.persons IF x.role = '{r}' AND x.name IS NOT NULL]"
    return f"""
  SELECT id, imdb_rating, genres, title, description, directors, actors, writers,
         [x.name FOR x IN directors] AS directors_names,
         [x.name FOR x IN actors] AS actors_names,
         [x.name FOR x IN writers] AS writers_names
  FROM (
    SELECT s.id,
           CASE WHEN s.rating IS NULL OR s.rating = 0 THEN 0.0 ELSE s.rating END AS imdb_rating,
           coalesce(s.genres, []::VARCHAR[]) AS genres,
           CASE WHEN s.title IS NULL OR s.title = '' THEN 'Untitled' ELSE s.title END AS title,
           coalesce(s.description, '') AS description,
           {role.format(t=MEMBER_T, r='director')} AS directors,
           {role.format(t=MEMBER_T, r='actor')} AS actors,
           {role.format(t=MEMBER_T, r='writer')} AS writers
    FROM (SELECT f.*, g.genres, coalesce(m.persons, []::{PERSON_T}[]) AS persons
          FROM ({films}) f
          LEFT JOIN ({GENRES_BY_FILM}) g ON g.id = f.id
          LEFT JOIN ({MEMBERS_BY_FILM}) m ON m.id = f.id
          WHERE f.rating IS NULL OR NOT isnan(f.rating)) s
  )"""


DATED_FILMS = f"SELECT * FROM film_work WHERE modified IS NOT NULL AND modified > {MIN_TS}"


def upsert_into_index(docs: str) -> str:
    return f"""
WITH docs AS ({docs})
SELECT * FROM movies_index WHERE id NOT IN (SELECT id FROM docs)
UNION ALL
SELECT * FROM docs"""


LATEST_VERSIONS = """
  SELECT id, title, description, rating, type, created, modified, exported_at, versions
  FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions,
               row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, exported_at DESC,
                 title DESC NULLS LAST, description DESC NULLS LAST, rating DESC NULLS LAST,
                 type DESC NULLS LAST, created DESC NULLS LAST) AS r
        FROM film_work_updates) t
  WHERE r = 1 AND modified IS NOT NULL"""

STORED_CURSOR = f"""
  SELECT CASE WHEN regexp_full_match(coalesce(v, ''), '{ISO_RE}')
                   AND try_cast(CASE WHEN regexp_matches(v, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN v ELSE v || '+00:00' END
                                AS TIMESTAMPTZ) IS NOT NULL
              THEN try_cast(CASE WHEN regexp_matches(v, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN v ELSE v || '+00:00' END
                            AS TIMESTAMPTZ)
              ELSE {MIN_TS} END AS c
  FROM (SELECT arg_max(state_value, entry_id) AS v FROM state_entries WHERE state_key = 'last_modified')"""


def _text_values() -> str:
    parts = [
        "SELECT id, 'title' AS field, NULL::INTEGER AS elem, title AS value FROM movies_index",
        "SELECT id, 'description', NULL::INTEGER, description FROM movies_index",
    ]
    for f in ("directors_names", "actors_names", "writers_names"):
        parts.append(f"SELECT id, '{f}', (i - 1)::INTEGER, {f}[i] FROM movies_index, generate_series(1, len({f})) t(i)")
    for f in ("directors", "actors", "writers"):
        parts.append(f"SELECT id, '{f}.name', (i - 1)::INTEGER, {f}[i].name FROM movies_index, "
                     f"generate_series(1, len({f})) t(i)")
    return "\n  UNION ALL ".join(parts)


TOKENS = f"""
  SELECT id, field, elem, (j - 1)::INTEGER AS pos, terms[j] AS term
  FROM (SELECT id, field, elem, regexp_extract_all(value, '{TOKEN_RE_SQL}') AS terms
        FROM ({_text_values()}) v WHERE value IS NOT NULL AND value <> '') x,
       generate_series(1, len(terms)) s(j)"""

BUILD_MOVIE_DOCUMENTS = documents_from(DATED_FILMS)

FILM_GENRES = f"""
SELECT f.id, coalesce(g.genres, []::VARCHAR[]) AS genres
FROM film_work f LEFT JOIN ({GENRES_BY_FILM}) g ON g.id = f.id"""

FILM_MEMBERS = f"""
SELECT f.id, coalesce(m.persons, []::{PERSON_T}[]) AS persons
FROM film_work f LEFT JOIN ({MEMBERS_BY_FILM}) m ON m.id = f.id"""

CHANGED_SINCE = f"SELECT id, modified FROM ({DATED_FILMS})"

HIGH_WATER_MARK = f"""
SELECT coalesce(max(modified), {MIN_TS}) AS cursor, count(*) AS rows FROM ({DATED_FILMS})"""

PARSE_STORED_CURSOR = f"""
SELECT entry_id,
       CASE WHEN ok THEN ts ELSE {MIN_TS} END AS cursor, ok AS valid
FROM (SELECT entry_id,
             coalesce(regexp_full_match(state_value, '{ISO_RE}'), false) AND ts IS NOT NULL AS ok, ts
      FROM (SELECT *, try_cast(CASE WHEN regexp_matches(state_value, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$')
                                    THEN state_value ELSE state_value || '+00:00' END AS TIMESTAMPTZ) AS ts
            FROM state_entries WHERE state_key = 'last_modified'))"""

FULL_REFRESH_SYNC = upsert_into_index(BUILD_MOVIE_DOCUMENTS)
INCREMENTAL_SYNC = FULL_REFRESH_SYNC
RESUME_SYNC = upsert_into_index(documents_from(
    f"SELECT * FROM film_work WHERE modified IS NOT NULL AND modified > ({STORED_CURSOR})"))
UPSERT_FILM_UPDATES = upsert_into_index(documents_from(
    f"SELECT id, title, description, rating, type, created, modified FROM ({LATEST_VERSIONS})"))
RESYNC_GIVEN_FILMS = upsert_into_index(documents_from(
    "SELECT * FROM film_work WHERE id IN (SELECT id FROM film_work_updates)"))

SYNC_RUN_METRICS = f"""
WITH docs AS ({BUILD_MOVIE_DOCUMENTS}),
     sel AS ({DATED_FILMS})
SELECT (SELECT count(*) FROM sel) AS fetched,
       (SELECT count(*) FROM docs) AS built,
       (SELECT count(*) FROM sel WHERE isnan(rating)) AS rejected,
       (SELECT count(*) FROM docs) AS written,
       (SELECT count(*) FROM ({FULL_REFRESH_SYNC})) AS index_rows"""

QUARANTINE_BAD_ROWS = f"""
WITH sel AS ({DATED_FILMS})
SELECT id, 'film' AS stage, 'nan_rating' AS reason, NULL::VARCHAR AS ref FROM sel WHERE isnan(rating)
UNION
SELECT * FROM (
  SELECT l.film_work_id AS id, 'person' AS stage,
         CASE WHEN p.id IS NULL THEN 'dangling_person'
              WHEN p.full_name IS NULL THEN 'null_name'
              WHEN l.role IS NULL THEN 'null_role'
              WHEN l.role NOT IN ('director', 'actor', 'writer') THEN 'unknown_role' END AS reason,
         l.person_id AS ref
  FROM (SELECT DISTINCT film_work_id, person_id, role FROM person_film_work
        WHERE film_work_id IN (SELECT id FROM sel)) l
  LEFT JOIN person p ON p.id = l.person_id) x
WHERE reason IS NOT NULL"""

MATCH_ALL_DOCUMENTS = "SELECT id, 1.0::DOUBLE AS score FROM movies_index"

LOOKUP_DOCUMENTS_BY_ID = "SELECT * FROM movies_index WHERE id IN (SELECT id FROM film_work_updates)"

SORT_BY_TITLE = """
SELECT row_number() OVER (ORDER BY title, id)::INTEGER AS rank, id, title
FROM movies_index ORDER BY title, id LIMIT 100"""

GENRE_FACET = """
SELECT genre, count(*) AS documents
FROM (SELECT DISTINCT id, unnest(genres) AS genre FROM movies_index) t
WHERE genre IS NOT NULL GROUP BY genre ORDER BY documents DESC, genre LIMIT 100"""

ACTOR_FACET = """
SELECT actor_id, min(name) AS name, count(DISTINCT id) AS documents
FROM (SELECT id, a.id AS actor_id, a.name AS name FROM (SELECT id, unnest(actors) AS a FROM movies_index)) t
WHERE actor_id IS NOT NULL
GROUP BY actor_id ORDER BY documents DESC, actor_id LIMIT 100"""

FILMS_WITHOUT_DIRECTORS = "SELECT id, title FROM movies_index WHERE len(directors) = 0"

SEARCH_BY_GENRE_TERM = """
SELECT DISTINCT g.name AS genre, m.id
FROM (SELECT id, unnest(genres) AS gv FROM movies_index) m JOIN genre g ON g.name = m.gv"""

FIND_PLACEHOLDER_TEXT = """
SELECT id, 'title' AS field, title AS value FROM movies_index WHERE lower(title) LIKE '%n/a%'
UNION ALL
SELECT id, 'description', description FROM movies_index WHERE lower(description) LIKE '%n/a%'"""

AUDIT_DOCUMENTS = """
WITH d AS (SELECT * FROM movies_index)
SELECT 'placeholder_description' AS rule, count(*) FILTER (WHERE lower(description) LIKE '%n/a%') AS documents FROM d
UNION ALL SELECT 'untitled', count(*) FILTER (WHERE title = 'Untitled') FROM d
UNION ALL SELECT 'zero_rating', count(*) FILTER (WHERE imdb_rating = 0.0) FROM d
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE imdb_rating < 0 OR imdb_rating > 10) FROM d
UNION ALL SELECT 'null_genre', count(*) FILTER (WHERE len([x FOR x IN genres IF x IS NULL]) > 0) FROM d
UNION ALL SELECT 'no_genre', count(*) FILTER (WHERE len(genres) = 0) FROM d
UNION ALL SELECT 'no_director', count(*) FILTER (WHERE len(directors) = 0) FROM d
UNION ALL SELECT 'names_mismatch', count(*) FILTER (WHERE
      [x.name FOR x IN directors] IS DISTINCT FROM directors_names
   OR [x.name FOR x IN actors] IS DISTINCT FROM actors_names
   OR [x.name FOR x IN writers] IS DISTINCT FROM writers_names) FROM d
UNION ALL SELECT 'duplicate_member', count(*) FILTER (WHERE
      len(list_distinct([x.id FOR x IN directors])) < len(directors)
   OR len(list_distinct([x.id FOR x IN actors])) < len(actors)
   OR len(list_distinct([x.id FOR x IN writers])) < len(writers)) FROM d"""

STALE_INDEX_DOCUMENTS = """
SELECT m.id, CASE WHEN f.id IS NULL THEN 'deleted' ELSE 'undated' END AS reason
FROM movies_index m LEFT JOIN film_work f ON f.id = m.id
WHERE f.id IS NULL OR f.modified IS NULL"""

DANGLING_LINKS_REPORT = """
WITH g AS (SELECT film_work_id, genre_id AS ref_id, count(*) AS rows FROM genre_film_work GROUP BY ALL),
     p AS (SELECT film_work_id, person_id AS ref_id, count(*) AS rows FROM person_film_work GROUP BY ALL),
     x AS (
  SELECT 'genre_film_work' AS bridge, g.film_work_id, g.ref_id,
         g.film_work_id IN (SELECT id FROM film_work) AS film_ok,
         coalesce(g.ref_id IN (SELECT id FROM genre), false) AS ref_ok, rows FROM g
  UNION ALL
  SELECT 'person_film_work', p.film_work_id, p.ref_id,
         p.film_work_id IN (SELECT id FROM film_work),
         coalesce(p.ref_id IN (SELECT id FROM person), false), rows FROM p)
SELECT bridge, film_work_id, ref_id,
       CASE WHEN NOT film_ok AND NOT ref_ok THEN 'both' WHEN NOT film_ok THEN 'film' ELSE 'ref' END AS missing,
       rows
FROM x WHERE NOT film_ok OR NOT ref_ok"""

DUPLICATE_LINKS_REPORT = """
SELECT 'genre_film_work' AS bridge, film_work_id, genre_id AS ref_id, NULL::VARCHAR AS role, count(*) AS copies
FROM genre_film_work GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'person_film_work', film_work_id, person_id, role, count(*)
FROM person_film_work GROUP BY ALL HAVING count(*) >= 2"""

UNKNOWN_ROLES_REPORT = """
SELECT role, count(*) AS links, count(DISTINCT film_work_id) AS films,
       coalesce(role IN ('director', 'actor', 'writer'), false) AS kept
FROM person_film_work GROUP BY role"""

DUPLICATE_PERSON_NAMES = """
SELECT full_name, count(DISTINCT id) AS persons, list_sort(list(DISTINCT id)) AS ids
FROM person WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(DISTINCT id) >= 2"""

MULTI_ROLE_PEOPLE = """
SELECT film_work_id, person_id, list_sort(list(DISTINCT role)) AS roles
FROM person_film_work
WHERE role IN ('director', 'actor', 'writer') AND person_id IN (SELECT id FROM person)
GROUP BY film_work_id, person_id HAVING count(DISTINCT role) >= 2"""

LATEST_FILM_VERSIONS = LATEST_VERSIONS

LATE_CHANGE_DETECTION = """
WITH per AS (SELECT exported_at, max(modified) AS m FROM film_work_updates WHERE modified IS NOT NULL GROUP BY exported_at),
     seen AS (SELECT exported_at, max(m) OVER (ORDER BY exported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
              FROM per)
SELECT u.id, u.modified, u.exported_at,
       (epoch_us(s.s) - epoch_us(u.modified)) // 1000000 AS behind_seconds
FROM film_work_updates u JOIN seen s ON s.exported_at = u.exported_at
WHERE u.modified IS NOT NULL AND s.s IS NOT NULL AND u.modified <= s.s"""

PERSON_FILMOGRAPHY = f"""
WITH docs AS ({BUILD_MOVIE_DOCUMENTS}),
     pairs AS (
  SELECT DISTINCT m.id AS person_id, 'director' AS role, d.id AS film FROM docs d, unnest(d.directors) AS u(m)
  UNION SELECT DISTINCT m.id, 'actor', d.id FROM docs d, unnest(d.actors) AS u(m)
  UNION SELECT DISTINCT m.id, 'writer', d.id FROM docs d, unnest(d.writers) AS u(m))
SELECT person_id, role, p.full_name AS name, list_sort(list(film)) AS films, count(*) AS n_films
FROM pairs LEFT JOIN person p ON p.id = pairs.person_id
GROUP BY person_id, role, p.full_name"""

TOKENIZE_TEXT_FIELDS = TOKENS
LOWERCASE_TOKENS = f"SELECT id, field, elem, pos, lower(term) AS term FROM ({TOKENS})"
DROP_ENGLISH_STOPWORDS = (f"SELECT * FROM ({LOWERCASE_TOKENS}) WHERE term NOT IN ("
                          + ", ".join(f"'{w}'" for w in ENGLISH_STOP) + ")")




def _last_changes(table: str, keys: str) -> str:
    return f"SELECT {keys}, arg_max(operation, change_id) AS operation, arg_max(coalesce(name, ''), change_id) AS name, arg_max(name IS NULL, change_id) AS unnamed FROM log WHERE table_name = '{table}' GROUP BY {keys}"


# The change log over the dumped tables; ``main.`` names the tables before the changes.
APPLY_CATALOGUE_CHANGES = f"""
WITH log AS (
  SELECT * FROM catalogue_changes
  WHERE operation IN ('upsert', 'delete') AND CASE table_name
    WHEN 'person' THEN person_id IS NOT NULL WHEN 'genre' THEN genre_id IS NOT NULL
    WHEN 'genre_film_work' THEN film_work_id IS NOT NULL AND genre_id IS NOT NULL
    WHEN 'person_film_work' THEN film_work_id IS NOT NULL AND person_id IS NOT NULL
    WHEN 'film_work' THEN film_work_id IS NOT NULL AND operation = 'delete' ELSE false END),
gone AS (SELECT film_work_id AS id FROM log WHERE table_name = 'film_work'),
touched AS (
  SELECT film_work_id AS id FROM log
  UNION SELECT film_work_id FROM main.person_film_work WHERE person_id IN (SELECT person_id FROM log WHERE person_id IS NOT NULL)
  UNION SELECT film_work_id FROM main.genre_film_work WHERE genre_id IN (SELECT genre_id FROM log WHERE genre_id IS NOT NULL)),
people AS ({_last_changes('person', 'person_id')}),
kinds AS ({_last_changes('genre', 'genre_id')}),
credits AS ({_last_changes('person_film_work', 'film_work_id, person_id, role')}),
links AS ({_last_changes('genre_film_work', 'film_work_id, genre_id')}),
new_person AS (
  SELECT id, full_name FROM main.person WHERE id NOT IN (SELECT person_id FROM people)
  UNION ALL SELECT person_id, CASE WHEN NOT unnamed THEN name END FROM people WHERE operation = 'upsert'),
new_genre AS (
  SELECT id, name FROM main.genre WHERE id NOT IN (SELECT genre_id FROM kinds)
  UNION ALL SELECT genre_id, CASE WHEN NOT unnamed THEN name END FROM kinds WHERE operation = 'upsert'),
new_person_film_work AS (
  SELECT film_work_id, person_id, role FROM main.person_film_work p WHERE NOT EXISTS (
    SELECT 1 FROM credits c WHERE c.film_work_id = p.film_work_id AND c.person_id = p.person_id AND c.role IS NOT DISTINCT FROM p.role)
  UNION ALL SELECT film_work_id, person_id, role FROM credits WHERE operation = 'upsert'),
new_genre_film_work AS (
  SELECT film_work_id, genre_id FROM main.genre_film_work p WHERE NOT EXISTS (
    SELECT 1 FROM links c WHERE c.film_work_id = p.film_work_id AND c.genre_id = p.genre_id)
  UNION ALL SELECT film_work_id, genre_id FROM links WHERE operation = 'upsert'),
docs AS ({re.sub(r"(FROM|JOIN) (genre_film_work|genre|person_film_work|person) ", r"\1 new_\2 ", documents_from(
    "SELECT * FROM film_work WHERE id IN (SELECT id FROM touched) AND id NOT IN (SELECT id FROM gone)"))})
SELECT * FROM movies_index WHERE id NOT IN (SELECT id FROM docs) AND id NOT IN (SELECT id FROM gone)
UNION ALL SELECT * FROM docs"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "build_movie_documents": BUILD_MOVIE_DOCUMENTS,
        "film_genres": FILM_GENRES,
        "film_members": FILM_MEMBERS,
        "apply_catalogue_changes": APPLY_CATALOGUE_CHANGES,
        "quarantine_bad_rows": QUARANTINE_BAD_ROWS,
        "match_all_documents": MATCH_ALL_DOCUMENTS,
        "lookup_documents_by_id": LOOKUP_DOCUMENTS_BY_ID,
        "sort_by_title": SORT_BY_TITLE,
        "genre_facet": GENRE_FACET,
        "actor_facet": ACTOR_FACET,
        "films_without_directors": FILMS_WITHOUT_DIRECTORS,
        "search_by_genre_term": SEARCH_BY_GENRE_TERM,
        "find_placeholder_text": FIND_PLACEHOLDER_TEXT,
        "audit_documents": AUDIT_DOCUMENTS,
        "stale_index_documents": STALE_INDEX_DOCUMENTS,
        "dangling_links_report": DANGLING_LINKS_REPORT,
        "duplicate_links_report": DUPLICATE_LINKS_REPORT,
        "unknown_roles_report": UNKNOWN_ROLES_REPORT,
        "duplicate_person_names": DUPLICATE_PERSON_NAMES,
        "multi_role_people": MULTI_ROLE_PEOPLE,
        "latest_film_versions": LATEST_FILM_VERSIONS,
        "late_change_detection": LATE_CHANGE_DETECTION,
        "person_filmography": PERSON_FILMOGRAPHY,
        "tokenize_text_fields": TOKENIZE_TEXT_FIELDS,
        "lowercase_tokens": LOWERCASE_TOKENS,
        "drop_english_stopwords": DROP_ENGLISH_STOPWORDS,
    }
