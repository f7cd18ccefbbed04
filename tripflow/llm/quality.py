"""Decide which documents are good enough by weak supervision.

Simple rules look at a document and vote "good", "bad" or abstain. No rule is
trusted outright: expectation-maximisation estimates from the votes alone how
often each rule says what about good and about bad documents, and a document
stays if its posterior probability of being good reaches a threshold.

Everything is built-in expressions over each row's own word array, so a
document never leaves its row; the estimation works on the table of distinct
vote patterns, which has at most 3 rows to the power of the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import corpus_table, stored, words

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
#: Frequent function words of English, German, French and Spanish: running text has some.
STOP_WORDS = ["the", "of", "and", "to", "in", "that", "der", "die", "und", "das", "den", "von",
              "le", "la", "les", "et", "des", "que", "el", "los", "de", "en"]


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text that the rules look at.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words that lie in a three-word window found twice or more in the text
    (windows are compared by 64-bit hash). A null or blank text measures 0
    throughout. Input columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t\n\x0B\f\r]")))
    out = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    w, n = F.col("_words"), F.size("_words")
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": without(SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": without(r"\p{Lu}+").cast("long"),
        "n_stop_words": F.size(F.array_intersect(w, F.array(*map(F.lit, STOP_WORDS)))).cast("long"),
        "_hashes": F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))),
    })
    # only texts with some window twice need to know where their windows lie
    placed = F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    out = out.withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(placed)))
    s = F.col("_windows")
    twice = F.filter(s, lambda x, j: (x["h"] == F.get(s, j + 1)["h"]) | (x["h"] == F.get(s, j - 1)["h"]))
    out = out.withColumn("_twice", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        "_twice", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"])
    return (out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_hashes", "_windows", "_twice"))


@dataclass(frozen=True)
class Rule:
    """Votes "bad" where ``bad`` holds, else "good" where ``good`` holds, else abstains."""

    name: str
    good: Column
    bad: Column

    def vote(self) -> Column:
        return F.when(self.bad, -1).when(self.good, 1).otherwise(0)


def default_rules() -> list[Rule]:
    """Rules over the measures of :func:`text_measures`."""
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    size, symbols = F.col("word_chars") / n, F.col("n_symbols") / n
    repeats, capitals = F.col("n_repeat_words") / n, F.col("n_capitals") / chars
    dups = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    return [
        Rule("length", n >= 100, n < MIN_WORDS),
        Rule("word_size", size.between(3.5, 8), ~size.between(2.5, 12)),
        Rule("symbols", symbols < 0.01, symbols > 0.1),
        Rule("lines", dups < 0.05, dups > 0.3),
        Rule("repeats", repeats < 0.15, repeats > 0.4),
        Rule("capitals", capitals < 0.1, capitals > 0.3),
        Rule("stop_words", F.col("n_stop_words") >= 3, F.col("n_stop_words") == 0),
    ]


@dataclass
class VoteModel:
    """P(good), and for each rule P(vote | good) and P(vote | bad) of the votes -1, 0 and 1."""

    prior: float
    good: dict[str, dict[int, float]]
    bad: dict[str, dict[int, float]]

    def posterior(self) -> Column:
        """P(good | votes) over the vote columns."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule in self.good:
            ratio = {v: math.log(self.good[rule][v] / self.bad[rule][v]) for v in (-1, 0, 1)}
            odds = odds + F.when(F.col(rule) < 0, ratio[-1]).when(F.col(rule) > 0, ratio[1]).otherwise(ratio[0])
        return 1 / (1 + F.exp(-odds))


def estimate_votes(patterns: DataFrame, rules: list[str], rounds: int = 30, tolerance: float = 1e-3) -> VoteModel:
    """Fit a :class:`VoteModel` to vote patterns (a column for each rule, and ``n``) by expectation-maximisation.

    Starts from rules that are right more often than not, which also fixes
    which of the two classes is "good". Each round is one aggregate over the
    pattern table; counts are smoothed by one document, so a vote that was
    never seen keeps a small probability. Without rows the start is returned.
    """
    model = VoteModel(0.8, {r: {-1: 0.02, 0: 0.18, 1: 0.8} for r in rules}, {r: {-1: 0.3, 0: 0.2, 1: 0.5} for r in rules})
    for _ in range(rounds):
        p = model.posterior()
        sums = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("_p")).alias("good")]
        for k, r in enumerate(rules):
            for v in (-1, 0, 1):
                hit = F.when(F.col(r) == v, F.col("n")).otherwise(0)
                sums += [F.sum(hit * F.col("_p")).alias(f"g{k}_{v + 1}"), F.sum(hit).alias(f"n{k}_{v + 1}")]
        s = patterns.withColumn("_p", p).agg(*sums).first()
        if not s.n:
            return model
        bad = s.n - s.good
        new = VoteModel((s.good + 1) / (s.n + 2), {}, {})
        for k, r in enumerate(rules):
            new.good[r] = {v: (s[f"g{k}_{v + 1}"] + 1) / (s.good + 3) for v in (-1, 0, 1)}
            new.bad[r] = {v: (s[f"n{k}_{v + 1}"] - s[f"g{k}_{v + 1}"] + 1) / (bad + 3) for v in (-1, 0, 1)}
        moved = max(abs(new.prior - model.prior),
                    *(abs(a[r][v] - b[r][v]) for a, b in ((new.good, model.good), (new.bad, model.bad))
                      for r in rules for v in (-1, 0, 1)))
        model = new
        if moved < tolerance:
            break
    return model


def judge_documents(measured: DataFrame, rules: list[Rule] | None = None, threshold: float = 0.8) -> DataFrame:
    """Documents with their measures, plus ``base_failed``, ``quality`` (P(good)) and ``kept``.

    ``measured`` comes from :func:`text_measures`. It is read twice, so store
    it first. The text itself is no longer needed.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated three-word windows; these are never kept and take no
    part in the estimation. A null text has no words and fails. Input columns
    named like a result are replaced; repeated rows are judged alike.
    """
    rules = rules or default_rules()
    names = [f"_vote_{r.name}" for r in rules]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumns({n: r.vote() for n, r in zip(names, rules)})
    patterns = judged.where(~F.col("base_failed")).groupBy(*names).agg(F.count("*").alias("n"))
    model = estimate_votes(stored(patterns.coalesce(1), "votes"), names)
    return (judged.withColumn("quality", model.posterior())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*names))


def document_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = text_measures(corpus_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    return judge_documents(stored(measured, "measures")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "quality")
