"""Toxicity by the nearest labelled examples.

Labelled texts become TF-IDF vectors over the terms that tell the labels apart.  An
inverted index over them, cut into blocks with each term's greatest weight in a block,
finds the exact nearest examples of a text: blocks are read in the order of the cosine
they could reach at most, until none can beat the examples found.  The examples vote,
weighted by their cosine, and are the evidence for the score."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import field, slices
from marquee.session import ship_package

EXAMPLES = 20_000
TERMS = 4000
NEIGHBOURS = 15
BLOCK = 64
PRIOR = 0.5

SURPRISE = 7.0

words_of = re.compile(r"\w+").findall


def terms_of(word: str) -> tuple[str, ...]:
    """A word's terms: itself and, for longer words, its first five and seven letters, so
    that inflected and compound forms count together."""
    return (word, f"{word[:5]}*", f"{word[:7]}*") if len(word) > 7 else (word, f"{word[:5]}*") if len(word) > 5 else (word,)


@dataclass
class Index:
    """Vectors of the labelled examples that hold a term, by block and by term."""
    terms: dict[str, int]
    idf: np.ndarray
    toxic: np.ndarray      # label of each example
    ids: np.ndarray        # its document
    postings: list         # per term: examples and weights
    starts: np.ndarray     # per term and block: where its postings begin
    most: np.ndarray       # per term and block: the greatest weight
    base: float            # share of toxic examples among those without any term

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Terms and unit-length weights of a text."""
        by_term: dict[int, int] = defaultdict(int)
        for word, n in Counter(words_of(text.lower())).items():
            for term in terms_of(word):
                if term in self.terms:
                    by_term[self.terms[term]] += n
        terms = np.array(sorted(by_term), np.int64)
        weights = np.array([1 + np.log(by_term[t]) for t in terms.tolist()]) * self.idf[terms]
        return terms, weights / max(np.sqrt((weights ** 2).sum()), 1e-12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of greatest cosine, and the cosines."""
        bounds = weights @ self.most[terms]
        best, found = np.zeros(0), np.zeros(0, np.int64)
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or len(best) == k and bounds[b] <= best[-1]:
                break
            cosine = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights.tolist()):
                a, z = self.starts[t, b], self.starts[t, b + 1]
                if a < z:
                    examples, values = self.postings[t]
                    cosine[examples[a:z] - b * BLOCK] += w * values[a:z]
            hit = np.flatnonzero(cosine)
            best, found = np.concatenate([best, cosine[hit]]), np.concatenate([found, hit + b * BLOCK])
            order = np.lexsort((found, -best))[:k]
            best, found = best[order], found[order]
        return found, best

    def score(self, text: str, k: int = NEIGHBOURS) -> tuple[float, list, list]:
        """Score, evidence (documents) and terms of a text."""
        terms, weights = self.vector(text)
        if not len(terms):
            return self.base, [], []
        found, cosine = self.nearest(terms, weights, k)
        votes = ((cosine * self.toxic[found]).sum() + PRIOR * self.base) / (cosine.sum() + PRIOR)
        names = {t: w for w, t in self.terms.items()}
        return float(min(max(votes, 0.0), 1.0)), self.ids[found].tolist(), [names[t] for t in terms.tolist()]


def build_index(examples: list[tuple[int, int, dict[str, int]]], terms: list[str], base: float) -> Index:
    """An index over (document, label, counts of its terms)."""
    number = {t: i for i, t in enumerate(terms)}
    df = np.ones(len(terms))
    for _, _, counts in examples:
        df[[number[t] for t in counts]] += 1
    idf = np.log1p((len(examples) + 1) / df)
    postings = defaultdict(lambda: ([], []))
    for i, (_, _, counts) in enumerate(examples):
        weights = {number[t]: (1 + np.log(n)) * idf[number[t]] for t, n in counts.items()}
        norm = np.sqrt(sum(w * w for w in weights.values()))
        for t, w in weights.items():
            postings[t][0].append(i)
            postings[t][1].append(w / norm)
    blocks = len(examples) // BLOCK + 1
    lists, starts, most = [], np.zeros((len(terms), blocks + 1), np.int64), np.zeros((len(terms), blocks))
    for t in range(len(terms)):
        at, weights = np.array(postings[t][0], np.int64), np.array(postings[t][1])
        lists.append((at, weights))
        starts[t] = np.searchsorted(at, np.arange(blocks + 1) * BLOCK)
        np.maximum.at(most[t], at // BLOCK, weights)
    return Index(number, idf, np.array([y for _, y, _ in examples]), np.array([d for d, _, _ in examples], np.int64), lists, starts, most, base)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for part in slices(batches, "text"):
        for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
            for term in {t for word in set(words_of(text.lower())) for t in terms_of(word)}:
                counts[term][toxic] += 1
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
                                     ["term", "clean", "toxic"])


def _uses(terms: frozenset[str]):
    """Each example's uses of the terms, as (term, the word behind it)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = []
            for text in part["text"].to_pylist():
                words = words_of(text.lower())
                found.append([{"term": t, "next": n} for w, n in zip(words, [*words[1:], ""]) for t in terms_of(w) if t in terms])
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], pa.array(found, pa.list_(pa.struct([("term", pa.string()), ("next", pa.string())])))],
                                             ["doc_id", "toxic", "uses"])
    return run


def learn(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> Index:
    """An index of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``limit`` of its rows are used,
    chosen by a hash of the id, so what is broadcast and gathered is bounded.  Terms are
    those that toxic examples hold far more often than chance allows, before at least three
    different words and more than in clean ones: many copies of one text do not make its
    words toxic."""
    ship_package(docs.sparkSession)
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = dict(texts.groupBy("toxic").count().collect())
    clean, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    share, usual = F.col("toxic") / toxic, F.col("clean") / clean
    pooled = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    surprise = (share - usual) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean) + 1e-12)
    counts = texts.select("text", "toxic").mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    likely = [r[0] for r in counts.where("toxic >= 3").where(surprise >= SURPRISE).orderBy(surprise.desc(), "term").limit(TERMS).collect()]
    uses = texts.select("doc_id", "toxic", "text").mapInArrow(
        _uses(frozenset(likely)), "doc_id long, toxic int, uses array<struct<term: string, next: string>>").collect()
    behind: dict[str, list[set]] = {t: [set(), set()] for t in likely}
    for _, label, found in uses:
        for term, following in found:
            behind[term][label].add(following)
    terms = [t for t, (no, yes) in behind.items() if len(yes) >= 3 and len(yes) > len(no)]
    known, examples, bare = set(terms), [], [0, 0]
    for doc, label, found in sorted(uses, key=lambda r: r[0]):
        if held := Counter(t for t, _ in found if t in known):
            examples.append((doc, label, held))
        else:
            bare[label] += 1
    return build_index(examples, terms, (bare[1] + 0.1) / (sum(bare) + 1))


def _score(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "row.text"):
            found = [index.score(t or "") for t in field(part, "row.text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array([s for s, _, _ in found], pa.float64()), pa.array([e for _, e, _ in found], pa.list_(pa.int64())),
                 pa.array([t for _, _, t in found], pa.list_(pa.string()))], ["row", "score", "evidence", "terms"])
    return run


def score_texts(docs: DataFrame, index: Index) -> DataFrame:
    """A toxicity score from 0 to 1 for each ``text``: ``row`` (the input row), ``score``,
    ``evidence`` (the nearest labelled documents) and ``terms`` (the words that led there).

    A null or empty text, like any without a known term, gets the share of toxic examples
    among such.  Repeated rows are each answered; without labels all scores are low.
    Nothing is shuffled."""
    ship_package(docs.sparkSession)
    frame = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    schema = frame.withColumns({"score": F.lit(0.0), "evidence": F.array().cast("array<long>"), "terms": F.array().cast("array<string>")}).schema
    return frame.mapInArrow(_score(index), schema)
