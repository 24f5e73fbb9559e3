"""Near-duplicate texts by a prefix-tree join of their word n-gram sets.

Equal sets are joined first, so copies count once.  Min-hash bands bring sets together that
could be similar; at the threshold a pair is missed with a chance below 1e-10.  Each such
cluster is then joined exactly: its sets, in one global order of n-grams, form a prefix
tree, and a walk through the tree carries the overlaps with all other sets along, so that
sets with a common beginning share that work.  A subtree ends where what is left of its
sets could not lift any overlap to the threshold."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices, utf8, word_spans
from marquee.llm.components import connected
from marquee.llm.hashing import mix, word_hashes
from marquee.session import materialize, run_folder, ship_package

ROWS = 4
MISSED = 1e-10
BLOCK = 140

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False


def shingles(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's set of ``width``-word n-grams as sorted hashes.  Words are parted by
    ASCII white space, A-Z lowered; a text with fewer words has one n-gram, all of them."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    first, last, rows = word_spans(_WORD[data], offsets)
    words = word_hashes(data, first, last)
    grams = np.zeros(len(words), np.uint64)
    for k in range(width):
        grams[:len(words) - k] = mix(grams[:len(words) - k] + words[k:])
    found = []
    for a, b in zip(rows, rows[1:]):
        if b - a >= width:
            found.append(np.unique(grams[a:b - width + 1]))
        else:
            whole = np.full(int(b > a), b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k:k + 1])
            found.append(whole)
    return found


def _bands(grams: np.ndarray, bands: int) -> np.ndarray:
    """One hash for every band of ``ROWS`` min-hashes."""
    seeds = np.random.default_rng(11)
    factor = seeds.integers(0, 1 << 32, bands * ROWS, np.uint32) | np.uint32(1)
    shift = seeds.integers(0, 1 << 32, bands * ROWS, np.uint32)
    small = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * ROWS, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(small), 4096):
        np.minimum(least, ((small[a:a + 4096, None] ^ shift) * factor).min(axis=0), out=least)
    out = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, ROWS).T:
        out = mix(out + column)
    return out.view(np.int64)


def _sign(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingles(part["text"], width)
            names = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(names, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_bands(s, bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "set_id", "n_shingles", "bands"])
    return run


def tree_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``percent`` per cent."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    links = np.zeros((n, n), bool)
    grams, which, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-held_by, kind="stable")
    place = np.empty(len(grams), np.int64)
    place[order] = np.arange(len(grams))
    shared = int((held_by > 1).sum())  # n-grams of one set come last and overlap with nothing
    of_set = np.repeat(np.arange(n), sizes)
    member = np.zeros((shared, n), np.uint8)
    at = place[which]
    member[at[at < shared], of_set[at < shared]] = 1
    paths = [np.sort(p[p < shared]) for p in np.split(at, np.cumsum(sizes)[:-1])]
    need = -(-percent * (sizes[:, None] + sizes) // (100 + percent))  # least overlap of a pair
    need[np.arange(n), np.arange(n)] = np.iinfo(np.int32).max
    stack = [(0, np.zeros(n, np.int64))]  # depth in the tree and the overlaps down to there
    before = np.zeros(0, np.int64)
    for s in sorted(range(n), key=lambda s: paths[s].tolist()):
        path = paths[s]
        m = min(len(path), len(before))
        differ = np.flatnonzero(path[:m] != before[:m])
        common = int(differ[0]) if len(differ) else m
        while stack[-1][0] > common:
            stack.pop()
        depth, overlap = stack[-1]
        if depth < common:
            overlap = overlap + member[path[depth:common]].sum(axis=0, dtype=np.int64)
            stack.append((common, overlap))
        before = path
        if (overlap + len(path) - common >= need[s]).any():
            links[s] = overlap + member[path[common:]].sum(axis=0, dtype=np.int64) >= need[s]
    return links


def _join(width: int, percent: int):
    def groups(batches):
        for batch in slices(batches, "text"):
            yield from zip(*(batch[c].to_pylist() for c in ("cluster", "p", "q", "node", "block", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (_, p, q), members in groupby(groups(batches), key=lambda r: r[:3]):
            members = list(members)
            nodes, block = np.array([m[3] for m in members]), np.array([m[4] for m in members])
            links = tree_links(shingles(pa.array([m[5] for m in members], pa.string()), width), percent)
            if p != q:
                links &= block[:, None] != block
            root = np.arange(len(nodes))
            while True:  # the smallest member reached so far
                least = np.minimum(root, np.where(links, root, len(nodes)).min(axis=1))
                if (least == root).all():
                    break
                root = least
            rows += zip(nodes.tolist(), nodes[root].tolist(), links.sum(axis=1).tolist())
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "links"), r)) for r in rows])
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "links"), r)) for r in rows])
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``width``-word n-grams have a Jaccard similarity of
    at least ``percent`` per cent, directly or through others.

    ``docs`` has ``doc_id`` (a whole number, once per document) and ``text``.  Columns:
    ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and
    ``n_links`` (similar texts that differ from this one's set).  Texts that are null or
    without words are in no group but their own; rows without ``doc_id`` have no
    component; a ``doc_id`` that repeats gives a row each time, and its texts must agree.

    A cluster is joined in blocks of ``BLOCK`` sets, so no task holds a large one."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))
    signed = materialize(texts.mapInArrow(_sign(width, bands), "doc_id long, set_id binary, n_shingles long, bands array<long>"), folder)
    named = signed.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    posted = materialize(sets.select("node", F.explode("bands").alias("band")), folder)
    hubs = posted.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    clusters = connected(posted.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")), f"{folder}/clusters")

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("p"), F.greatest("block", other).alias("q")))
    places = placed.select("node", F.col("component").alias("cluster"), "block", pairs.alias("pairs"))
    # The places grow with the documents, so they are never broadcast.
    work = texts.join(places.hint("merge"), texts["doc_id"] == places["node"]).select("cluster", "node", "block", "text", F.explode("pairs").alias("pair")).select("cluster", "pair.p", "pair.q", "node", "block", "text")
    joined = materialize(work.repartition("cluster", "p", "q").sortWithinPartitions("cluster", "p", "q", "node").mapInArrow(
        _join(width, percent), "a long, b long, links long"), folder)
    groups = connected(joined, f"{folder}/groups")
    links = joined.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))

    nodes = sets.select("set_id", "node").join(groups, "node", "left").join(links, "node", "left")
    return signed.select("doc_id", "set_id", "n_shingles").join(nodes, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
