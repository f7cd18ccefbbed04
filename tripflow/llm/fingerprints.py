"""SimHash fingerprints of texts and a search for all fingerprints within a few bits, in built-in functions alone.

Each word of a text votes on 64 bits by its hash, for a bit that is one and
against a bit that is zero, and weighs more the longer it is, as long words
tell more about a text than short ones. The signs of the sums are the
fingerprint, so texts that share much wording differ in few bits.

To search, the 64 bits are cut into blocks, and for every choice of blocks
there is a table of all fingerprints with those blocks in front. Two
fingerprints within the radius agree on all blocks of some choice, so each is
found by equality in one of the tables, and none is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import words

#: The weight of the longest words; those of up to three letters weigh 1.
MOST = 7
#: Eight sums in one integer, each of every eighth bit. So few words are summed at once that none reaches 128.
_LANES = 0x0101010101010101
_AT_ONCE = 127 // MOST


def _total(values: Column, each: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + each(v))


def _votes(terms: Column) -> Column:
    """Eight integers with the votes for all 64 bits, and a ninth with all votes cast."""
    def lane(k: int) -> Column:
        return _total(terms, lambda t: F.shiftright(t["hash"], k).bitwiseAND(F.lit(_LANES)) * t["weight"])
    return F.array(*[lane(k) for k in range(8)], _total(terms, lambda t: t["weight"]))


def _signs(parts: Column) -> Column:
    """The fingerprint, from the votes of each part of a text."""
    def votes(bit: int) -> Column:
        return _total(parts, lambda p: F.shiftrightunsigned(p[bit % 8], bit - bit % 8).bitwiseAND(F.lit(127)))
    cast = _total(parts, lambda p: p[8])
    bits = [F.when(2 * votes(b) > cast, F.lit((1 << b) - ((1 << 64) if b == 63 else 0)).cast("long")).otherwise(F.lit(0).cast("long"))
            for b in range(64)]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return bits[0]


def fingerprint(text: Column) -> Column:
    """The 64-bit fingerprint of each text as a signed integer.

    Words end at ASCII white space. Equal texts have equal fingerprints; texts
    without words (null, empty, blank) have the fingerprint 0.
    """
    terms = F.transform(words(text), lambda w: F.struct(
        F.xxhash64(w).alias("hash"), F.greatest(F.lit(1), F.least(F.length(w) - 2, F.lit(MOST))).cast("long").alias("weight")))
    # a list of one item gives its item a name, so it isn't computed again for each use
    parts = F.transform(F.array(terms), lambda ts: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ts), F.lit(1)), F.lit(_AT_ONCE)), lambda at: _votes(F.slice(ts, at, F.lit(_AT_ONCE)))))
    return F.transform(parts, _signs)[0]


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1; about 0.5 for texts that have nothing in common."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def within_radius(queries: DataFrame, prints: DataFrame, radius: int, front: int = 2) -> DataFrame:
    """(fingerprint, found, distance): all fingerprints of ``prints`` within ``radius`` bits of each one of ``queries``.

    Both have a column fingerprint. Each pair of different values comes once,
    however often they occur; nulls find nothing. The bits are cut into
    ``radius + front`` blocks, of which each table has ``front`` in front.
    """
    n = radius + front
    edges = [64 * k // n for k in range(n + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(n), front)]
    signed = [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return rows.select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(m) for m in signed])).alias("table", "blocks"))
    bits = F.col("fingerprint").bitwiseXOR(F.col("found"))
    # a pair may meet in several tables; it counts in the first
    first = F.lit(-1)
    for k in reversed(range(len(signed))):
        first = F.when(bits.bitwiseAND(signed[k]) == 0, k).otherwise(first)
    q, p = tables(queries, "fingerprint").alias("q"), tables(prints, "found").alias("p")
    near = (F.col("q.table") == F.col("p.table")) & (F.col("q.blocks") == F.col("p.blocks")) & (F.bit_count(bits) <= radius)
    return q.join(p, near & (first == F.col("q.table"))).select("fingerprint", "found", F.bit_count(bits).alias("distance"))


def count_near(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, n_near): how many rows of ``prints`` lie within ``radius`` bits of each fingerprint of ``queries``."""
    copies = prints.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("copies"))
    pairs = within_radius(queries, copies.withColumnRenamed("found", "fingerprint"), radius)
    return pairs.join(copies, "found").groupBy("fingerprint").agg(F.sum("copies").alias("n_near"))
