"""Score documents by a stupid-backoff word model of the whole corpus.

Documents are dealt into blocks of bounded size. Each block explodes its texts
into words and word pairs, adds up equal ones and deals them out by their hash.
Each part of the hash range so holds the count table of its n-grams: it adds up
the counts of all blocks and joins the sums to the n-grams each block sent.
Back in its block, every document sums its words' scores.

An n-gram crosses the network once for each block that has it, however often it
occurs there, so frequent ones gather nowhere. The rows between blocks and parts
hold many n-grams each, and never outnumber them.

A pair only counts if another document has it too; otherwise the score backs
off to the word alone, so a document does not vouch for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.frames import corpus_table

#: Text bytes of a block, about; its n-grams take some fifteen times as much memory in a task.
BLOCK_BYTES = 16 << 20
#: Small corpora are dealt into so many blocks, to use all cores.
LEAST_BLOCKS = 64
BACKOFF = 0.4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased (null: none)."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """word -> its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        self[word] = hashed = xxhash.xxh3_64_intdigest(word)
        return hashed


def text_grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, before, text) of the n words of some texts.

    ``grams`` holds the hashes of the start mark (an empty word), the n words
    and the n pairs of each word with the one before it. ``before`` is the place
    in ``grams`` of the word before each, the start mark's for a text's first
    word, and ``text`` the number of its text.
    """
    hashes = WordHashes()
    words = [np.fromiter(map(hashes.__getitem__, text_words(t.as_py())), np.uint64) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    word = np.concatenate([np.array([hashes[b""]], np.uint64), *words])
    before = np.arange(len(word) - 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return np.concatenate([word, word[before] * _FACTOR + word[1:]]), before, np.repeat(np.arange(len(sizes)), sizes)


def count_grams(block: pa.Table, parts: int) -> pa.Table:
    """(block, part, grams, counts): the distinct n-grams of a block in ascending order, cut by hash into parts.

    The start mark counts as often as there are words, so its sum over all
    blocks is the number of all words.
    """
    grams, before, _ = text_grams(block.column("text"))
    start = grams[0]
    grams, counts = np.unique(grams, return_counts=True)
    counts[np.searchsorted(grams, start)] = len(before)
    cuts = np.array([(part << 64) // parts for part in range(parts)], np.uint64)
    starts = np.append(np.searchsorted(grams, cuts), len(grams))
    some = np.flatnonzero(np.diff(starts))
    ends = pa.array(np.append(starts[some], len(grams)), pa.int32())
    return pa.table({
        "block": pa.array(np.full(len(some), block.column("block")[0].as_py()), pa.int32()), "part": pa.array(some, pa.int32()),
        "grams": pa.ListArray.from_arrays(ends, pa.array(grams.view(np.int64))),
        "counts": pa.ListArray.from_arrays(ends, pa.array(counts))})


def list_values(lists: pa.ChunkedArray) -> np.ndarray:
    """The items of all lists of a column in one array."""
    return np.concatenate([np.empty(0, np.int64), *(chunk.flatten().to_numpy() for chunk in lists.chunks)])


def add_counts(part: pa.Table) -> pa.Table:
    """(block, part, totals): for each n-gram that a block sent, in the same order, its count over all blocks."""
    _, place = np.unique(list_values(part.column("grams")), return_inverse=True)
    totals = np.bincount(place, list_values(part.column("counts"))).astype(np.int64)[place]
    ends = np.append(0, np.cumsum(pc.list_value_length(part.column("grams")).to_numpy()))
    return pa.table({"block": part.column("block"), "part": part.column("part"),
                     "totals": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(totals))})


def score_block(block: pa.Table, totals: pa.Table, backoff: float) -> pa.Table:
    """The scores of a block's documents, given the counts of its n-grams over all blocks."""
    grams, before, text = text_grams(block.column("text"))
    n = len(before)
    distinct, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
    total = list_values(totals.sort_by("part").column("totals"))
    if len(total) != len(distinct):
        raise ValueError(f"a block has {len(distinct)} n-grams but counts of {len(total)}: the documents changed meanwhile")
    pair, word, start = place[n + 1:], place[1:n + 1], place[0]
    # others have a pair if it occurs in another block, or in two texts of this one
    first, last = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    last[pair] = text
    first[pair[::-1]] = text[::-1]
    shared = ((total > counts) | (first != last))[pair]
    logs = np.log(np.maximum(total, 1))
    each = np.where(shared, logs[pair] - logs[place[before]], np.log(backoff) + logs[word] - logs[start])
    n_words = np.bincount(text, minlength=block.num_rows)
    log_score = np.bincount(text, each, block.num_rows)
    mean = pa.array(log_score / np.maximum(n_words, 1), mask=n_words == 0)
    return pa.table({"doc_id": block.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                     "log_score": pa.array(log_score, pa.float64()), "score": mean})


def score_documents(docs: DataFrame, backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, log_score (the sum over all words) and score (their mean) for every row of ``docs``.

    Null, empty and blank texts have no words, log_score 0 and a null score.
    Repeated rows vouch for each other and get equal scores; other columns are
    ignored. Scores don't depend on ``block_bytes``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(LEAST_BLOCKS, -(-size // block_bytes))
    blocks = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"), "doc_id", "text")

    def count(block: pa.Table) -> pa.Table:
        return count_grams(block, n_blocks)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return score_block(block, totals, backoff)
    grams = blocks.groupBy("block").applyInArrow(count, "block int, part int, grams array<bigint>, counts array<bigint>")
    totals = grams.groupBy("part").applyInArrow(add_counts, "block int, part int, totals array<bigint>")
    scores = StructType([docs.schema["doc_id"]]).add("n_words", "long").add("log_score", "double").add("score", "double")
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, scores)


def document_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """How well each document's wording fits the corpus."""
    return score_documents(corpus_table(spark, tables, "documents"))
