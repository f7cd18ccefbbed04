"""Fingerprints, manifests and runs against brute force, on small rows with odd cases among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from tripflow.llm import fingerprints, manifest, runs
from tripflow.llm.frames import stored

SCHEMA = "doc_id long, text string, lang string, n_chars int, digest string, hash string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 11)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[0]] * 4 + [texts[1] + " x", " \t\n", "", None, "one", "\n".join(["a b c d"] * 700)]
    found = [(k, t, rng.choice(["en", "de", "é", "", None]), len(t or "x"), "d", "h") for k, t in enumerate(texts)]
    return [*found, found[3], (4, None, "only", None, None, None), (None, "no id", "en", 5, None, None), (2**60 + 1, "large id", "en", 8, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "docs")


def plain_print(text):
    votes = [0] * 64
    for w in (text or "").split():
        h, weight = xxhash.xxh64_intdigest(w, 42), max(1, min(len(w) - 2, 7))
        votes = [v + (weight if h >> b & 1 else -weight) for b, v in enumerate(votes)]
    return sum(1 << b for b, v in enumerate(votes) if v > 0)


def test_fingerprints_match_a_plain_vote(docs, rows):
    got = docs.select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert sorted(r.f % 2**64 for r in got) == sorted(plain_print(r[1]) for r in rows)


def test_search_finds_all_fingerprints_within_the_radius(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in prints for _ in range(6)] + [0, 0, 2**63]
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in [*signed, None]], "fingerprint long")
    queries = df.limit(50)
    for radius in (0, 3):
        near = {(a, b): n for a in signed[:50] for b in signed if (n := ((a ^ b) % 2**64).bit_count()) <= radius}
        got = fingerprints.within_radius(queries, df, radius).collect()
        assert len(got) == len(near) and {(r.fingerprint, r.found): r.distance for r in got} == near
    counts = {r.fingerprint: r.n_near for r in fingerprints.count_near(queries, df, 3).collect()}
    assert counts == {a: sum(((a ^ b) % 2**64).bit_count() <= 3 for b in signed) for a in signed[:50]}
    assert fingerprints.count_near(queries, df.limit(0), 3).count() == 0


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[k:k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_proves_every_row_and_finds_changes(docs, rows, height):
    leaf = lambda r: sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:4]).encode()).hexdigest()
    trees = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(r[2], []).append(leaf(r))
    subroots = {k: plain_root(trees[k]) for k in sorted(trees, key=lambda k: (k is not None, (k or "").encode()))}
    root = plain_root(list(subroots.values()))
    changed = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = manifest.prove_rows(docs, ["doc_id", "text", "lang", "n_chars"], "lang", "doc_id", changed, height).collect()
    assert {r.root for r in got} == {root}
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf(r), subroots[r[2]]) for r in rows)
    assert all(manifest.fold(r.leaf, r.proof) == root for r in got)
    assert all(r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 3 != 0) for r in got)
    assert {r.doc_id for r in got} == {r[0] for r in rows}


def test_manifest_of_nothing_and_of_one_row(docs):
    assert manifest.prove_rows(docs.limit(0), ["doc_id"], "lang", "doc_id").count() == 0
    one = manifest.prove_rows(docs.where("doc_id = 5"), ["doc_id"], "lang", "doc_id").first()
    assert one.leaf == one.subroot == one.root and one.verified and one.proof == []


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    rng, n = random.Random(3), 0
    for _ in range(4000):
        words = []
        while len(words) < rng.randint(0, 60):
            words += [b"%d" % rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 3, 6])
        least = rng.choice([2, 3, 5, 12, 12])
        expected = plain_runs(words, least)
        assert runs.find_runs(words, least) == expected
        n += len(expected)
    assert n > 4000


def test_texts_lose_the_repeats_of_their_runs(docs, rows):
    got = runs.periodic_runs(docs)
    assert got.limit(0).count() == runs.periodic_runs(docs.limit(0)).count() == 0
    expected = []
    for r in rows:
        words = (r[1] or "").split()
        found = plain_runs(words, 12)
        again = {k for s, n, q in found for k in range(s + q, s + n)}
        expected.append((len(words), found, " ".join(w for k, w in enumerate(words) if k not in again)))
    assert sorted((r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in got.collect()) == sorted(expected)
    assert (2800, [(0, 2800, 4)], "a b c d") in expected
