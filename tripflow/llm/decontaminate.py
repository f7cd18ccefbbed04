"""Find passages of test sets in documents with the Wu-Manber multi-pattern search.

Texts are reduced to lower-case words. Every run of ten consecutive words of a
test item is a pattern. The search moves along a document with a table of
shifts: the few bytes at its end say how far the next possible match is away,
so most positions are never looked at. Where the shift is zero, the same bytes
select the few patterns to compare directly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import corpus_table

WINDOW = 10
#: Bytes of test items that are searched for at once; larger test sets take several passes over each text.
PART_BYTES = 1 << 19
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII (null: none)."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ") if text else []


class PatternTable:
    """Wu-Manber tables for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.reach = m = min(map(len, patterns))
        # blocks long enough that a random one is seldom part of a pattern
        self.block = b = min(m, max(1, math.ceil(math.log(2 * m * len(patterns), 6))))
        self.shift: dict[bytes, int] = {}
        self.bucket: dict[bytes, list[bytes]] = defaultdict(list)
        for p in patterns:
            for end in range(b, m + 1):
                key = p[end - b:end]
                self.shift[key] = min(self.shift.get(key, m), m - end)
            self.bucket[p[m - b:m]].append(p)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) of every occurrence, by start."""
        m, b, end, size = self.reach, self.block, self.reach, len(text)
        shift, far = self.shift.get, m - b + 1
        while end <= size:
            key = text[end - b:end]
            step = shift(key, far)
            if step:
                end += step
                continue
            for p in self.bucket[key]:
                if text.startswith(p, end - m):
                    yield end - m, p
            end += 1


class ItemSearch:
    """Looks for all windows of some test items in a text."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            found = [w for w in plain_words(text) if w]
            for at in range(max(1, len(found) - window + 1) if found else 0):
                self.items[b" " + b" ".join(found[at:at + window]) + b" "].add(item)
        # short patterns allow short shifts only, so they get tables of their own
        by_size = defaultdict(list)
        for p in self.items:
            by_size[min(len(p), 40).bit_length()].append(p)
        self.tables = [PatternTable(p) for p in by_size.values()]

    def hits(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, (first, behind last) word of each passage found, and the items it is from."""
        found = [w for w in plain_words(text) if w]
        line = b" " + b" ".join(found) + b" "
        spans, items = [], set()
        for table in self.tables:
            at = word = 0
            for start, p in table.find(line):
                word += line.count(b" ", at, start)
                at = start
                spans.append((word, word + p.count(b" ") - 1))
                items |= self.items[p]
        merged: list[tuple[int, int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(b, merged[-1][1])
            else:
                merged.append((a, b))
        return len(found), merged, items


def _search(known: Broadcast, window: int):
    """A column function that looks for the broadcast test items in texts."""
    spans = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    kind = pa.struct([("n_words", pa.int64()), ("passages", spans), ("items", pa.list_(pa.string()))])

    built: list[ItemSearch] = []  # a task builds the tables once and keeps them

    @F.arrow_udf("struct<n_words: long, passages: array<struct<first: int, last: int>>, items: array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(ItemSearch(known.value, window))
        found = [built[0].hits(t.as_py()) for t in texts]
        return pa.array([{"n_words": n, "passages": [{"first": a, "last": b} for a, b in spans],
                          "items": sorted(i for i in ids if i is not None)} for n, spans, ids in found], kind)
    return search


def find_test_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_hit, passages and items.

    ``items`` holds item_id and text. ``passages`` lists the (first, behind
    last) word of the parts of a text that are test passages; ``n_hit`` counts
    their words; ``items`` has the ids of the test items found, as sorted
    strings. An item shorter than the window is looked for as a whole; one
    without words is never found, and one without an id has no entry in
    ``items``. A null text has no words. Input columns named like a result are
    replaced; repeated rows and an empty test set are fine.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    names = []
    for k in range(parts):
        # one part's size is bounded, whatever the size of the test set
        rows = items.where(part == k).select(F.col("item_id").cast("string"), "text").collect()
        known = spark.sparkContext.broadcast([(r[0], r[1]) for r in rows])

        names.append(f"_found{k}")
        docs = docs.withColumn(names[-1], _search(known, window)("text"))
    passages = F.array_distinct(F.concat(*[F.col(n)["passages"] for n in names]))
    hit = F.array_distinct(F.flatten(F.transform(passages, lambda p: F.sequence(p["first"], p["last"] - 1))))
    return docs.withColumns({
        "n_words": F.col(names[0])["n_words"], "n_hit": F.size(hit).cast("long"), "passages": passages,
        "items": F.sort_array(F.array_distinct(F.concat(*[F.col(n)["items"] for n in names])))}).drop(*names)


def test_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = corpus_table(spark, tables, "documents").select("doc_id", "text")
    found = find_test_items(docs, corpus_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
