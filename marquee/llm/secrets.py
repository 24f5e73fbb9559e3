"""Secrets in documents, in DataFrame functions only.

A wide pattern finds strings that could be credentials: long ones with a digit wherever they
stand, and any value that is assigned to a credential's name.  Each place is a finding with
its own surroundings.  A random forest then removes the false positives by the string's length, its changes between kinds of characters, how much
of it is common words, the document's path, and the words beside it.  It is trained on
labelled findings; where nobody has labelled any, ``presume_labels`` labels those that are
plain from their form or from what they are assigned to, and the forest judges the rest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize, run_folder

# A credential's name up to where its value begins: ``api_key=``, ``"password": "``, ``Authorization: Bearer ``.
ASSIGNMENT = (r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|auth(?:orization|entication)?|bearer|credentials?)"
              r"(?![a-z]|(?<=[A-Z])[A-Z])[A-Za-z_.-]{0,30}+[0-9]{0,2}+\\?[\"']?\]?[ \t]*+[:=]{1,2}+>?[ \t]*+(?:(?i:bearer|basic)[ \t]++)?+")
OPENING = r"(?:\"\"\"|'{3}|[\"'])?+"
# Quoted values end at their quote, others at white space or the next ``&name=``, without closing commas and stops.
VALUE = (r"(?:\"(?:\"\")?+(?:\\.|[^\"\\\n])++(?=\")|'(?:'')?+(?:\\.|[^'\\\n])++(?=')"
         r"|(?![\"']{2})(?:(?!&(?:amp;)?[\w.-]+=(?![=\s]|$)|[,;.]*(?:\s|$))\S)++)")
LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}+(?![A-Za-z0-9+/_-]))?"
NAME_START = r"(?<![\w./+-])[\w./+-]{0,100}?"
CANDIDATE = f"{NAME_START}{ASSIGNMENT}{VALUE}|{LONG}"
# Beginnings that issuers of credentials give to their keys.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{30,}$|^xox[abprs]-|^[sr]k_(live|test)_|^AIza|^eyJ[A-Za-z0-9_-]{10,}"
NAMED = r"(?i)(token|secret|passw(or)?d|passwd|pwd|api.?key|access.?key|private.?key|auth|bearer|credentials?)"
NUMBER = "^[0-9_=/+-]+$"
HARMLESS = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|dummy|placeholder|(.)\2{7}"
# Values that stand for another or for none: ``${TOKEN}``, ``<your key>``, ``None``, ``read_key(``, ``os.environ[``.
REFERENCE = r"^\$?[{<\[(%].*[}>\])%]$|^\$[A-Z_]+$|^(?i:true|false|null|none|nil|undefined|yes|no|str|string|int|bytes)$|^[A-Za-z_][\w.]*[(\[]"
COMMON = "(?i)the|and|ing|tion|for|with|that|this|from|have|http|www|com|page|item|index|image|file|name|date|user|data|test|version"
FEATURES = ("length", "changes", "digits", "words", "test_path", "named", "assigned", "quoted")
LABELLED = 20_000
MASK = "[SECRET]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every place of a candidate string with what is beside it: ``doc_id``, ``text_key`` (a
    hash of the text), ``path``, ``finding``, ``position`` (from 1), ``before`` (40 characters,
    or more where the name that it is assigned to is longer), ``after``."""
    path = docs["source"].cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    found = docs.select("doc_id", "text", path.alias("path"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found")).where(
        F.size("found") > 0).withColumn("gaps", F.split("text", CANDIDATE))
    begins = F.expr("aggregate(sequence(0, size(found) - 1), struct(1 AS next, cast(array() AS array<int>) AS begins), (a, i) -> struct("
                    "a.next + length(gaps[i]) + length(found[i]) AS next, concat(a.begins, array(a.next + length(gaps[i]))) AS begins), a -> a.begins)")
    places = found.select("doc_id", "text", "path", F.arrays_zip("found", begins.alias("begins")).alias("places"))
    name = f"^{NAME_START}{ASSIGNMENT}{OPENING}(?=.)"

    def beside(place: Column) -> Column:
        named = F.length(F.regexp_extract(place["found"], name, 0))
        position, finding = place["begins"] + named, F.substr(place["found"], named + 1)
        width = F.least(F.greatest(F.lit(40), named), position - 1)
        return F.struct(finding.alias("finding"), position.alias("position"), F.substr("text", position - width, width).alias("before"),
                        F.substr("text", position + F.length(finding), F.lit(20)).alias("after"))

    return places.select("doc_id", F.xxhash64("text").alias("text_key"), "path", F.explode(F.transform("places", beside)).alias("x")).select(
        "doc_id", "text_key", "path", "x.*")


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the columns ``FEATURES`` to findings."""
    text, before = F.col("finding"), F.coalesce("before", F.lit(""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9"), "[^aA9]+", "-")
    number = lambda c: c.cast("double")
    return findings.withColumns({
        "length": number(F.length(text)),
        "changes": F.length(kinds) / F.length(text),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.length(text),
        "words": 1 - F.length(F.regexp_replace(text, COMMON, "")) / F.length(text),
        "test_path": number(F.coalesce(F.col("path").rlike("(?i)test|example|sample|docs?/|fixture"), F.lit(False))),
        "named": number(before.rlike(NAMED)),
        "assigned": number(before.rlike(r"[:=]\s*[\"']?$")),
        "quoted": number(before.rlike("[\"']$") & F.coalesce("after", F.lit("")).rlike("^[\"']")),
    })


def plain_label(text: Column, before: Column, after: Column) -> Column:
    """1 for an issuer's key format or a value assigned to a credential's name, 0 for numbers
    (but for passwords), UUIDs, placeholders, references and words of a sentence, else null."""
    assigned = before.rlike(f"{ASSIGNMENT}{OPENING}$")
    quoted = before.rlike("[\"']$")
    number = text.rlike(NUMBER) & ~(assigned & before.rlike(r"(?i)(passw(or)?d|passphrase|pwd)[^:=]*[:=]+[^:=]*$"))
    sentence = text.rlike("^[(]?[A-Za-z'’-]+[)!?]?$") & before.rlike(r":[ \t]+$") & after.rlike(r"^[,;.]*[ \t]+\S")
    harmless = number | text.rlike(HARMLESS) | ~quoted & (text.rlike(REFERENCE) | sentence) | text.rlike(r"^\$?[{<\[].*[}>\]]$")
    return F.when(harmless, 0).when(text.rlike(ISSUED) | assigned, 1)


def presume_labels(findings: DataFrame) -> DataFrame:
    """Adds ``label``: the plain ones, 0 for other strings that nothing names, else null."""
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    return findings.withColumn("label", F.coalesce(plain_label(F.col("finding"), before, after), F.when(~before.rlike(NAMED), 0)))


def score_findings(findings: DataFrame, labelled: DataFrame, limit: int = LABELLED) -> DataFrame:
    """Adds ``probability`` that a finding is a secret, by a forest trained on ``labelled``
    (findings with a ``label`` of 0 or 1; at most ``limit`` rows, chosen by hash).  When it
    holds one label only, nothing can be learned and every finding gets that label, or 1
    when there is none."""
    known = with_features(labelled.where("label IN (0, 1)").orderBy(F.xxhash64("finding", "before"), "finding", "before").limit(limit)).select(
        F.col("label").cast("double").alias("label"), *FEATURES)
    labels = [r[0] for r in known.select("label").distinct().collect()]
    if len(labels) < 2:
        return findings.withColumn("probability", F.lit(labels[0] if labels else 1.0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=7).fit(vectors.transform(known))
    forest = forest.copy()  # without the training summary, which holds the session and can't go to tasks once rows were observed
    scored = forest.transform(vectors.transform(with_features(findings)))
    return scored.select(*[findings[c] if c not in FEATURES else F.col(c) for c in findings.columns], vector_to_array("probability")[1].alias("probability"))


def score_places(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every place of a candidate string with its own ``probability``.  The candidates are
    written once, as training, labels and scores all read them."""
    findings = materialize(find_candidates(docs), run_folder(docs.sparkSession, "secrets"))
    if labelled is not None:
        return score_findings(findings, labelled)
    plain = plain_label(F.col("finding"), F.col("before"), F.col("after")).cast("double")
    return score_findings(findings, presume_labels(findings)).withColumn("probability", F.coalesce(plain, "probability"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every place of a candidate string in ``docs`` (``doc_id``, ``text`` and, as the path,
    ``source``) with its ``probability`` and ``is_secret``.

    A string has the highest probability of its places in the text: what is a credential in
    one place is one in all.  Null and empty texts have none; a null ``doc_id`` stays null;
    repeated rows repeat their findings."""
    string = Window.partitionBy("doc_id", "text_key", "finding")
    scored = score_places(docs, labelled).withColumn("probability", F.max("probability").over(string))
    return scored.withColumn("is_secret", F.col("probability") >= 0.5)


def mask_string(text: Column, secret: Column, mask: str) -> Column:
    """``text`` with ``secret`` masked: everywhere if it is long or no plain word or number,
    else only where it is assigned to a credential's name."""
    literal = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    assigned = F.concat(F.lit(f"({ASSIGNMENT}{OPENING})"), literal, F.lit(r"(?![A-Za-z0-9])"))
    kept = "$1" + mask.replace("\\", r"\\").replace("$", r"\$")
    distinct = (F.length(secret) >= 16) | (F.length(secret) >= 6) & secret.rlike("[^A-Za-z]") & secret.rlike("[^0-9]")
    return F.when(distinct, F.replace(text, secret, F.lit(mask))).otherwise(F.regexp_replace(text, assigned, F.lit(kept)))


def redact(docs: DataFrame, labelled: DataFrame | None = None, mask: str = MASK) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``, in all its places if
    one of them shows it to be a secret; other columns and all rows stay."""
    secrets = score_places(docs, labelled).where("probability >= 0.5").groupBy("text_key").agg(F.collect_set("finding").alias("secrets"))
    longest_first = F.reverse(F.array_sort(F.transform("secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))
    clean = F.aggregate(longest_first, F.col("row.text"), lambda text, s: mask_string(text, s["s"], mask))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(docs["text"]).alias("text_key"))
    return rows.join(secrets.hint("merge"), "text_key", "left").select(
        *[F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
