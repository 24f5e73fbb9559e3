"""Declared schemas of the catalogue tables and of the search document.

The document schema is strict: the collection holds exactly these eleven fields,
and every nested member holds exactly ``id`` and ``name``.  Each field carries its
search kind (``keyword``, ``text``, ``float`` or ``nested``) and the analyzer in its
``StructField.metadata`` so that the collection's layout travels with its data.
"""

from __future__ import annotations

from pyspark.sql import types as T

ANALYZER = "ru_en"

# Filters of the ru_en analyzer, in the order they run.
ANALYZER_CHAIN = (
    "standard_tokenizer",
    "lowercase",
    "english_stop",
    "english_stemmer",
    "english_possessive_stemmer",
    "russian_stop",
    "russian_stemmer",
)

COLLECTION_SETTINGS = {
    "analyzer": ANALYZER,
    "filters": list(ANALYZER_CHAIN),
    "dynamic": "strict",
}

FILM_WORK = "id STRING, title STRING, description STRING, rating DOUBLE, type STRING, created TIMESTAMP, modified TIMESTAMP"
GENRE = "id STRING, name STRING"
GENRE_FILM_WORK = "film_work_id STRING, genre_id STRING"
PERSON = "id STRING, full_name STRING"
PERSON_FILM_WORK = "film_work_id STRING, person_id STRING, role STRING"
FILM_WORK_UPDATES = FILM_WORK + ", exported_at TIMESTAMP"
BULK_LINES = "file_name STRING, line_no BIGINT, line STRING"
SEARCH_QUERIES = "query_id BIGINT, query_text STRING, issued_at TIMESTAMP"
CATALOGUE_CHANGES = ("change_id BIGINT, changed_at TIMESTAMP, table_name STRING, operation STRING, "
                     "film_work_id STRING, genre_id STRING, person_id STRING, role STRING, name STRING")
STATE_ENTRIES = "entry_id BIGINT, state_key STRING, state_value STRING, saved_at TIMESTAMP"

FILM_COLUMNS = ("id", "title", "description", "rating", "type", "created", "modified")

MEMBER = T.StructType([
    T.StructField("id", T.StringType(), True, {"kind": "keyword"}),
    T.StructField("name", T.StringType(), True, {"kind": "text", "analyzer": ANALYZER}),
])
PERSON_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
])

# A credit while a document is staged: ``known`` is false where the person does not exist.
CREDIT = T.StructType([*PERSON_ENTRY.fields, T.StructField("known", T.BooleanType())])

ROLE_FIELDS = {"director": "directors", "actor": "actors", "writer": "writers"}
MEMBER_FIELDS = tuple(ROLE_FIELDS.values())
NAME_FIELDS = tuple(f + "_names" for f in MEMBER_FIELDS)


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True, {"kind": "text", "analyzer": ANALYZER})


DOCUMENT = T.StructType(
    [
        T.StructField("id", T.StringType(), True, {"kind": "keyword"}),
        T.StructField("imdb_rating", T.DoubleType(), True, {"kind": "float"}),
        T.StructField("genres", T.ArrayType(T.StringType()), True, {"kind": "keyword"}),
        T.StructField("title", T.StringType(), True,
                      {"kind": "text", "analyzer": ANALYZER, "raw": "keyword"}),
        _text("description"),
    ]
    + [T.StructField(f, T.ArrayType(MEMBER), True, {"kind": "nested", "dynamic": "strict"})
       for f in MEMBER_FIELDS]
    + [T.StructField(f, T.ArrayType(T.StringType()), True,
                     {"kind": "text", "analyzer": ANALYZER}) for f in NAME_FIELDS]
)

DOCUMENT_FIELDS = tuple(f.name for f in DOCUMENT.fields)

# Text fields analyzed with ru_en; nested ones score each array element separately.
ROOT_TEXT_FIELDS = ("title", "description") + NAME_FIELDS
NESTED_TEXT_FIELDS = tuple(f + ".name" for f in MEMBER_FIELDS)
# Keyword fields are indexed whole and case-sensitive.
ROOT_KEYWORD_FIELDS = ("id", "genres", "title.raw")
NESTED_KEYWORD_FIELDS = tuple(f + ".id" for f in MEMBER_FIELDS)


def same_layout(actual: T.StructType, expected: T.StructType = DOCUMENT) -> bool:
    """True when two schemas have the same field names and types at every level
    (metadata and nullability aside)."""
    def strip(dt: T.DataType):
        if isinstance(dt, T.StructType):
            return tuple((f.name, strip(f.dataType)) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return ("array", strip(dt.elementType))
        return dt.simpleString()
    return strip(actual) == strip(expected)


class SchemaMismatch(ValueError):
    """A collection or document batch does not have the strict document layout."""


def enforce_layout(actual: T.StructType, expected: T.StructType = DOCUMENT) -> None:
    """Fail loudly when field names or types differ from the strict layout at any
    level (an extra root or member field, or another type)."""
    if not same_layout(actual, expected):
        raise SchemaMismatch(f"expected {expected.simpleString()}, got {actual.simpleString()}")
