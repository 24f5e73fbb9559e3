"""Bulk request files: serialize documents as action/document line pairs, and
ingest raw lines with strict validation.

Lines are parsed with ``from_json`` into ``map<string, variant>``: the parser
accepts NaN literals (so they can be reported as bad types rather than bad
JSON) and the variant values keep their JSON types for the type checks.  All
checks are JVM expressions.  An action is paired with the next non-empty line of its
file by a window over blocks of lines, so a file of any size spreads over tasks; what
stands at the borders of blocks is looked up separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.operators.documents import conform
from marquee.operators.upsert import latest_per_key

INDEX_NAME = "movies"
BLOCK_LINES = 100_000
ROOT_KEYS = S.DOCUMENT_FIELDS
MEMBER_KEYS = ("id", "name")
STRING_ARRAY_FIELDS = ("genres",) + S.NAME_FIELDS
SCALAR_TEXT_FIELDS = ("id", "title", "description")
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# -- export -----------------------------------------------------------------

def document_json(docs: DataFrame) -> Column:
    """The document as one JSON object with every field present (nulls as null,
    empty arrays as [])."""
    return F.to_json(F.struct(*[F.col(f) for f in S.DOCUMENT_FIELDS]), {"ignoreNullFields": "false"})


def action_json(index_name: str = INDEX_NAME) -> Column:
    return F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id")).alias("index")))


def bulk_records(docs: DataFrame, index_name: str = INDEX_NAME) -> DataFrame:
    """(id, action, source) per non-empty document."""
    return (docs.where(F.col("id").isNotNull())
            .select("id", action_json(index_name).alias("action"), document_json(docs).alias("source")))


def write_bulk_files(records: DataFrame, path: str, max_docs: int = 100) -> None:
    """NDJSON files: one record is the action line and its document line, so a
    pair never splits across files; at most ``max_docs`` pairs per file, and
    every line (the last included) ends with a newline.  Without records nothing is
    written; ranges of ids leave no file empty."""
    if records.isEmpty():
        return
    (records.repartitionByRange("id").select(F.concat_ws("\n", "action", "source").alias("value"))
     .write.option("maxRecordsPerFile", max_docs).mode("errorifexists").text(path))


def read_bulk_files(lines: DataFrame) -> DataFrame:
    """Pair the action and document lines read back from bulk files by id."""
    parsed = lines.select(F.from_json("value", "map<string,variant>").alias("m"), "value")
    action_id = F.try_variant_get(F.col("m")["index"], "$._id", "string")
    doc_id = F.try_variant_get(F.col("m")["id"], "$", "string")
    actions = parsed.where(action_id.isNotNull()).select(action_id.alias("id"), F.col("value").alias("action"))
    docs = parsed.where(action_id.isNull()).select(doc_id.alias("id"), F.col("value").alias("source"))
    return actions.join(docs, "id")


def read_file_pairs(texts: DataFrame) -> DataFrame:
    """Like ``read_bulk_files``, from the whole text of each file (``value``): an action and its
    document follow each other there, so no line has to look for its partner elsewhere."""
    pairs = texts.select(F.explode(F.regexp_extract_all("value", F.lit(r"[^\n]+\n[^\n]+"), F.lit(0))).alias("pair"))
    action = F.substring_index("pair", "\n", 1)
    return pairs.select(F.get_json_object(action, "$.index._id").alias("id"), action.alias("action"),
                        F.substring_index("pair", "\n", -1).alias("source"))


# -- ingest -----------------------------------------------------------------

def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null(v: Column) -> Column:
    return v.isNull() | (_type(v) == F.lit("VOID"))


def _is_number(v: Column) -> Column:
    t = _type(v)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


# A number as JSON or a form field has it.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _rating_ok(v: Column) -> Column:
    d = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    as_text = F.when(text.rlike(NUMBER), text.try_cast("double"))  # the cast alone takes "1.5d", too
    return (_is_null(v) | (_is_number(v) & _finite(d))
            | ((_type(v) == F.lit("STRING")) & _finite(as_text)))


def _string_array_ok(v: Column) -> Column:
    arr = _elements(v)
    strings = F.forall(arr, lambda e: _is_null(e) | (_type(e) == F.lit("STRING")))
    return _is_null(v) | (_type(v) == F.lit("STRING")) | (arr.isNotNull() & strings)


def _scalar_ok(v: Column) -> Column:
    t = _type(v)
    return _is_null(v) | ~(t.startswith("OBJECT") | t.startswith("ARRAY"))


def _members_ok(v: Column) -> Column:
    arr = _elements(v)

    def element_ok(e):
        obj = F.try_variant_get(e, "$", "map<string,variant>")
        return (_type(e).startswith("OBJECT")
                & F.forall(F.map_values(obj), lambda x: _scalar_ok(x)))
    return _is_null(v) | (arr.isNotNull() & F.forall(arr, element_ok))


def _member_keys_ok(v: Column) -> Column:
    arr = _elements(v)

    def keys_ok(e):
        obj = F.try_variant_get(e, "$", "map<string,variant>")
        keys = F.coalesce(F.map_keys(obj), F.array().cast("array<string>"))
        return F.size(F.array_except(keys, F.array(*[F.lit(k) for k in MEMBER_KEYS]))) == 0
    return F.coalesce(F.forall(arr, keys_ok), F.lit(True))


def parse_object(line: Column) -> Column:
    """The map of a line that is exactly one JSON object, else null.  The parser stops at the
    end of the first value, so the line is read inside an array and inside an object: text
    behind the value breaks at least one of them."""
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,variant>>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "map<string,variant>", strict)
    return F.when((F.size(listed) == 1) & (F.size(held) == 1), listed[0])


def _is_action(m: Column) -> Column:
    return m.isNotNull() & (F.size(m) == 1) & F.coalesce(F.array_contains(F.map_keys(m), "index"), F.lit(False))


def block_borders(nonempty: DataFrame, block_lines: int) -> DataFrame:
    """(file_name, block, action_before, line_no_after, action_after): what stands before and
    after each block, for files of more than one.  Only these lines are parsed."""
    long_files = nonempty.where(F.col("line_no") >= block_lines).select("file_name").distinct()
    line = F.struct("line_no", "line")
    edges = (nonempty.join(long_files, "file_name", "left_semi").groupBy("file_name", "block")
             .agg(F.min(line).alias("first"), F.max(line).alias("last")))
    w = Window.partitionBy("file_name").orderBy("block")
    around = edges.select("file_name", "block", F.lag("last").over(w).alias("before"), F.lead("first").over(w).alias("after"))
    return around.select(
        "file_name", "block", _is_action(parse_object(F.col("before.line"))).alias("action_before"),
        F.col("after.line_no").alias("line_no_after"),
        F.when(F.col("after").isNotNull(), _is_action(parse_object(F.col("after.line")))).alias("action_after"))


def classify_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Adds to each non-empty line: ``m`` (parsed map or null), ``is_action``,
    ``prev_action`` (the previous non-empty line of the file is an action),
    ``next_line_no``/``next_is_action`` and ``doc_reason`` (first failing rule of a
    document line, null when it passes)."""
    nonempty = lines.where(F.col("line") != "").withColumn("block", F.floor(F.col("line_no") / block_lines))
    w = Window.partitionBy("file_name", "block").orderBy("line_no")
    c = (nonempty.withColumn("m", parse_object(F.col("line"))).withColumn("is_action", _is_action(F.col("m")))
         .withColumn("prev_action", F.lag("is_action").over(w))
         .withColumn("next_line_no", F.lead("line_no").over(w))
         .withColumn("next_is_action", F.lead("is_action").over(w))
         .join(block_borders(nonempty, block_lines), ["file_name", "block"], "left")
         .withColumn("prev_action", F.coalesce("prev_action", "action_before", F.lit(False)))
         .withColumn("next_line_no", F.coalesce("next_line_no", "line_no_after"))
         .withColumn("next_is_action", F.coalesce("next_is_action", "action_after"))
         .drop("block", "action_before", "line_no_after", "action_after"))
    mm = F.col("m")
    keys = F.map_keys(mm)
    unknown_root = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ROOT_KEYS]))) > 0
    unknown = unknown_root | F.coalesce(
        (~_member_keys_ok(mm["directors"])) | (~_member_keys_ok(mm["actors"])) | (~_member_keys_ok(mm["writers"])),
        F.lit(False))
    types_ok = _rating_ok(mm["imdb_rating"])
    for f in STRING_ARRAY_FIELDS:
        types_ok = types_ok & _string_array_ok(mm[f])
    for f in S.MEMBER_FIELDS:
        types_ok = types_ok & _members_ok(mm[f])
    for f in SCALAR_TEXT_FIELDS:
        types_ok = types_ok & _scalar_ok(mm[f])
    reason = (F.when(mm.isNull(), F.lit("bad_json"))
              .when(unknown, F.lit("unknown_field"))
              .when(~F.coalesce(types_ok, F.lit(False)), F.lit("bad_type"))
              .when(~F.col("prev_action"), F.lit("no_action")))
    return c.withColumn("doc_reason", F.when(~F.col("is_action"), reason))


def invalid_documents(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) per failing document line."""
    c = classify_lines(lines)
    return (c.where(~F.col("is_action") & F.col("doc_reason").isNotNull())
            .select("file_name", "line_no", F.col("doc_reason").alias("reason")))


def _string_array(v: Column) -> Column:
    as_array = F.try_variant_get(v, "$", "array<string>")
    bare = F.try_variant_get(v, "$", "string")
    return F.when(_type(v) == F.lit("STRING"), F.array(bare)).otherwise(as_array)


def coerce_document(m: Column) -> list[Column]:
    """Columns of the document schema from a validated map of variants."""
    d = F.try_variant_get(m["imdb_rating"], "$", "double")
    cols = [F.try_variant_get(m["id"], "$", "string").alias("id"),
            d.alias("imdb_rating"),
            _string_array(m["genres"]).alias("genres"),
            F.try_variant_get(m["title"], "$", "string").alias("title"),
            F.try_variant_get(m["description"], "$", "string").alias("description")]
    for f in S.MEMBER_FIELDS:
        cols.append(F.try_variant_get(m[f], "$", "array<struct<id:string,name:string>>").alias(f))
    for f in S.NAME_FIELDS:
        cols.append(_string_array(m[f]).alias(f))
    return cols


def pair_documents(lines: DataFrame, index_name: str = INDEX_NAME,
                   block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Pair each action with the next non-empty line and validate the pair.

    Returns (valid, rejects): valid rows are (file_name, line_no, document
    columns...); rejects are (file_name, line_no, reason)."""
    c = classify_lines(lines, block_lines)
    docs = c.where(~F.col("is_action")).select(
        F.col("file_name").alias("doc_file"), F.col("line_no").alias("doc_line_no"), F.col("m").alias("doc"),
        "doc_reason", "prev_action")
    actions = c.where(F.col("is_action")).select(
        "file_name", F.col("line_no").alias("action_line_no"), "next_line_no", "next_is_action",
        F.try_variant_get(F.col("m")["index"], "$._index", "string").alias("_index"),
        F.try_variant_get(F.col("m")["index"], "$._id", "string").alias("_id"))
    no_document = (actions.where(F.col("next_line_no").isNull() | F.col("next_is_action"))
                   .select("file_name", F.col("action_line_no").alias("line_no"), F.lit("no_document").alias("reason")))
    paired = actions.where(~F.coalesce(F.col("next_is_action"), F.lit(True))).join(
        docs, (F.col("file_name") == F.col("doc_file")) & (F.col("next_line_no") == F.col("doc_line_no")))
    paired = paired.select("file_name", "doc_line_no", "doc", "doc_reason", "_index", "_id")
    doc_id = F.try_variant_get(F.col("doc")["id"], "$", "string")
    reason = (F.when(~F.coalesce(F.col("_index") == F.lit(index_name), F.lit(False)), F.lit("wrong_index"))
              .when(F.col("doc_reason").isNotNull(), F.col("doc_reason"))
              .when(~F.coalesce(F.col("_id") == doc_id, F.lit(False)), F.lit("id_mismatch")))
    judged = paired.withColumn("reason", reason)
    pair_rejects = judged.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("doc_line_no").alias("line_no"), "reason")
    orphans = docs.where(~F.col("prev_action")).select(
        F.col("doc_file").alias("file_name"), F.col("doc_line_no").alias("line_no"),
        F.col("doc_reason").alias("reason"))
    valid = judged.where(F.col("reason").isNull()).select(
        "file_name", F.col("doc_line_no").alias("line_no"), *coerce_document(F.col("doc")))
    return valid, no_document.unionByName(pair_rejects).unionByName(orphans)


def latest_documents(valid: DataFrame) -> DataFrame:
    """One document per id: the one from the latest file, then latest line."""
    latest = latest_per_key(valid, "id", F.struct("file_name", "line_no"))
    return conform(latest)
