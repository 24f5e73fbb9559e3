"""Manifest proofs against a tree that is built from the rules, node by node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and the siblings of every leaf from the bottom up, before or after it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - 1], "") if i % 2 else ("", nodes[i + 1] if i + 1 < len(nodes) else ""))
        nodes, at = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for key, group, leaf, claimed in rows:
        groups.setdefault(group, []).append((key is not None, key, leaf, claimed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for members in groups.values():
        members.sort()
    trees = {g: tree([m[2] for m in groups[g]]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    out = []
    for g, over in zip(names, above):
        for (_, key, leaf, claimed), path in zip(groups[g], trees[g][1]):
            found = claimed
            for before, after in path + over:
                found = digest(before + found + after)
            out.append((str(key), str(g), leaf, trees[g][0], root, [b + a for b, a in path + over if b or a], found, found == root))
    return sorted(out)


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_equals_a_tree_built_node_by_node(spark, bits):
    rows = [(i, g, digest(f"{g}{i}"), digest(f"{g}{i}{'x' * (i % 5 == 0)}")) for g, n in [("b", 37), ("a", 8), ("é", 1), (None, 5), ("z", 2)] for i in range(n)]
    rows += [rows[3], rows[3], (None, "a", digest("no key"), digest("no key"))]
    leaves = spark.createDataFrame(rows, "key long, name string, leaf string, claimed string").withColumn("position", F.lit("clash")).repartition(4)
    got = manifest.prove(leaves, "name", ["key"], bits=bits).collect()
    assert sorted((str(r.row.key), str(r.row.name), r.leaf, r.subroot, r.root, r.proof, r.folded_root, r.verified) for r in got) == expected(rows)
    assert {r.row.position for r in got} == {"clash"}


def test_one_row_and_none(spark):
    leaves = spark.createDataFrame([(1, "a", "ab", "ab"), (2, "b", "cd", "cd")], "key long, name string, leaf string, claimed string")
    alone = manifest.prove(leaves.where("key = 1"), "name", ["key"]).first()
    assert (alone.root, alone.subroot, alone.proof, alone.verified) == ("ab", "ab", [], True)
    assert manifest.prove(leaves.where("key = 3"), "name", ["key"]).count() == 0


def test_row_digest_tells_rows_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("", "a"), ("-", None), ("é", "1:b"), ("é1:", "b")], "a string, b string")
    digests = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(digests)) == 6 and digests[4] == digest("2:é3:1:b")
