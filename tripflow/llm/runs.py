"""Find periodic runs of words in texts: stretches where the same words follow each other again and again.

A run with period q repeats itself q words on, so its first and second round
are two places of one word sequence that can't be extended to either side: a
maximal pair. All places of a text are sorted by what follows them, and the
lengths of what neighbours have in common make a tree of intervals: each holds
the places of one word sequence. From the leaves up, places are joined in text
order, each with the class of the word left of it. Two places are a maximal
pair if they come from different children and different classes, and the pair
is a run if they are no further apart than their common words are long. Only
neighbouring places can be: a place between them would also make a period, a
shorter one. So each run is found once, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_LENGTH = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeats_words(words: list[bytes], n: int) -> bool:
    """Whether any ``n`` consecutive words may occur twice; never false if they do."""
    if len(words) <= n:
        return False
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = hashes[:len(words) - n + 1].copy()
    for k in range(1, n):
        mixed = mixed * _FACTOR + hashes[k:len(words) - n + 1 + k]
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of a sequence sorted by what follows them, and how many codes each has in common with the next place."""
    n = len(codes)
    ranks, size = [np.append(np.unique(codes, return_inverse=True)[1] + 1, 0)], 1
    while size < n and ranks[-1].max() < n:
        last = ranks[-1]
        after = np.zeros(n, np.int64)
        after[:n - size] = last[size:n]
        ranks.append(np.append(np.unique(last[:n] * (n + 1) + after, return_inverse=True)[1] + 1, 0))
        size *= 2
    order = np.argsort(ranks[-1][:n])
    a, b = order[:-1].copy(), order[1:].copy()
    # equal ranks mean equal codes over the whole size; the end of the text has a rank of its own
    for rank in reversed(ranks):
        same = (rank[a] == rank[b]) & (np.maximum(a, b) < n)
        a, b = np.where(same, np.minimum(a + size, n), a), np.where(same, np.minimum(b + size, n), b)
        size //= 2
    return order, np.append(a - order[:-1], 0)


def find_runs(words: list[bytes], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_length`` words and two periods, by start, then period."""
    least = (min_length + 1) // 2
    if not repeats_words(words, least):
        return []
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    order, common = suffix_order(np.array(codes, np.int64))
    shared = common >= least
    held = np.flatnonzero(shared | np.append(False, shared[:-1]))
    n, found = len(codes), set()
    # intervals not yet ended: length in common, places in text order, those of them that may have new neighbours
    open_intervals: list[tuple[int, list[int], list[int]]] = []

    def joined(places: list[int], new: list[int], child: list[int]) -> tuple[list[int], list[int]]:
        if len(child) > len(places):
            places, child, new = child, places, []
        for p in child:
            insort(places, p)
        return places, new + child

    for place, depth in zip(order[held].tolist(), common[held].tolist()):
        child = [place]
        while open_intervals and open_intervals[-1][0] > depth:
            size, places, new = open_intervals.pop()
            child, new = joined(places, new, child)
            for p in new:
                at = bisect_left(child, p)
                for a, b in zip(child[max(at - 1, 0):at + 1], child[max(at, 1):at + 2]):
                    if (b - a <= size and b - a + size >= min_length and (a == 0 or codes[a - 1] != codes[b - 1])
                            and (b + size == n or codes[a + size] != codes[b + size])):
                        found.add((a, b - a + size, b - a))
        if depth >= least:
            if open_intervals and open_intervals[-1][0] == depth:
                _, places, new = open_intervals.pop()
                open_intervals.append((depth, *joined(places, new, child)))
            else:
                open_intervals.append((depth, child, []))
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, n_words, runs and collapsed_text for every row of ``docs`` (doc_id, text).

    Words end at ASCII white space. ``runs`` holds start (word number), length
    and period of each run, by start, then period. ``collapsed_text`` is the
    text with each run cut to its first period and one blank between words.
    Null, empty and blank texts have no runs and an empty text. Repeated ids
    and rows keep their rows; other columns are ignored. Each text is handled
    where it lies, so nothing is shuffled.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, texts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                found = find_runs(words, min_length)
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(without_repeats(words, found) if found else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(_RUN)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed_text"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
