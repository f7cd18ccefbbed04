"""Corpus operators against brute force, on small rows with odd cases among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tripflow.llm import decontaminate, language_model, packing, quality, sharding, simhash, token_files
from tripflow.llm.frames import stored
from tripflow.llm.tokens import PieceIds, tokenizer_path

SCHEMA = "doc_id long, text string, shard string, n_words string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(sentence(rng, 14) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " more", sentence(rng, 5000), None, "", " \n\t", "x", "É ß\n" * 40]
    rows = [(k, t, "s", "w") for k, t in enumerate(texts)]
    return [*rows, rows[3], (4, "the same id", None, None), (None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "docs")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_differ_by_one_and_slots_have_no_gaps(docs, empty, rows):
    dealt = sharding.shard_documents(docs, 7).toPandas()
    assert len(dealt) == len(rows)
    sizes = dealt.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in dealt.groupby("shard"))
    assert sharding.shard_documents(empty, 7).count() == 0


def test_adding_a_shard_moves_few_documents(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'x' as text")
    old, new = (sharding.shard_documents(docs, n).toPandas().set_index("doc_id").shard.sort_index() for n in (8, 9))
    assert (old != new).mean() < 0.2


def test_measures_match_a_plain_count(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        at = {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i:i + 3]), []).append(i)
        twice = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(3)}
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice)
    got = quality.text_measures(docs).select("n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(plain(r[1]) for r in rows)


def test_quality_keeps_clean_text_and_rejects_junk(spark, empty):
    rng = random.Random(1)
    clean = [" the ".join(sentence(rng, 12) for _ in range(12)) + " and of to" for _ in range(150)]
    junk = [re.sub(r"(\w+)", r"\1###", t).upper() for t in clean[:40]]
    rows = [(k, t, None, None) for k, t in enumerate(clean + junk)]
    judged = quality.judge_documents(stored(quality.text_measures(spark.createDataFrame(rows, SCHEMA)), "m")).toPandas()
    assert judged[judged.doc_id < 150].kept.all() and not judged[judged.doc_id >= 150].kept.any()
    assert quality.judge_documents(quality.text_measures(empty)).count() == 0


def test_fingerprints_and_groups_match_all_pairs(docs, empty, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = np.array([plain(r[1]) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = np.arange(len(rows))
    while ((least := np.where(near, group, len(rows)).min(1)) != group).any():
        group = least
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    got = simhash.near_duplicates(docs, 4, 4).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1], x[2] or 0)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=key) == sorted(
        ((r[0], int(p), first[g]) for r, p, g in zip(rows, prints, group)), key=key)
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_a_split_block_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SPLIT", 50)
    # a chain of fingerprints, each one bit from the last
    prints = [0]
    for k in range(300):
        prints.append(prints[-1] ^ 1 << k * 7 % 40)
    df = spark.createDataFrame([(k, p) for k, p in enumerate(prints)], "doc_id long, fingerprint long")
    assert {r.component_id for r in simhash.group_by_fingerprint(df, 4).collect()} == {0}


def test_benchmark_windows_match_a_plain_search(spark, docs, empty, rows):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = " ".join(rows[7][1].split()[2:20])
    items = [(1, long.upper()), (2, "É, ß"), (3, None), (4, "..."), (10, long), (None, "x")]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    def plain(text):
        w, hit, ids = words(text), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= of
        return len(w), len(hit), sorted(str(i) for i in ids if i is not None)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_test_items(docs, tests).select("n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, got)) == sorted(plain(r[1]) for r in rows)
    assert decontaminate.find_test_items(docs, tests.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_test_items(empty, tests).count() == 0


def test_cached_pieces_give_the_tokenizers_ids():
    rng = random.Random(3)
    parts = [*" \n\t\r\x1c\x85\xa0　'.,!sStTeAé́ÉßΣİ²3½_|<>日👍", "'s", "'re", "<|endoftext|>", "the", "  "]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, plain = PieceIds(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(6000)] + ["end <|endoftext|> of text", "a b\nc d", "a\x1cb c"]
        for text in texts:
            assert np.frombuffer(ids.text_ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path, name = str(tmp_path / "tokens"), tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, path, name)
    read = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    plain = Tokenizer.from_file(name)
    assert sorted(map(list, read.ids)) == sorted(plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows)
    assert read.start.tolist() == [0, *np.cumsum(read.n_tokens)[:-1]]
    assert read.doc_id.dropna().is_monotonic_increasing
    assert [r.doc_id for r in token_files.find_documents(spark, path, [7]).collect()] == [7]


def test_every_token_is_packed_once(docs, empty, rows):
    name = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, name, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.sum()[:-1] == 64).all()
    assert (pieces.groupby("sequence_id").offset.min() == 0).all()
    plain = Tokenizer.from_file(name)
    expected = sorted(zlib.crc32(np.array(plain.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for r in rows)
    whole, got = b"".join(map(bytes, pieces.ids)), []
    for end in np.flatnonzero(pieces.start + pieces.length == pieces.doc_tokens):
        size = 4 * int(pieces.doc_tokens.iloc[end])
        got.append(zlib.crc32(whole[:size]))
        whole = whole[size:]
    assert not whole and sorted(got) == expected
    assert packing.pack_documents(empty, name, 64).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 2)
    assert sorted(keys) == list(range(64))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_language_model_prefers_common_wording(spark, empty):
    rows = [(k, "the cat sat on the mat", None, None) for k in range(5)] + [(9, "mat the on sat cat zebra", None, None), (10, None, None, None)]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 7 and got[0].score > got[9].score and got[10].score is None and got[10].n_words == 0
    assert language_model.score_documents(empty).count() == 0


@pytest.mark.parametrize(("least", "block_bytes"), [(1, 1 << 20), (1, 20_000), (5, 1 << 20), (64, 1 << 20), (1, 100)])
def test_language_model_matches_a_plain_count(docs, rows, monkeypatch, least, block_bytes):
    monkeypatch.setattr(language_model, "LEAST_BLOCKS", least)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    total = sum(words.values())
    def plain(text):
        own = Counter(zip([None, *text], text))
        return sum(n * math.log(pairs[p] / words.get(p[0], total) if pairs[p] > n else 0.4 * words[p[1]] / total) for p, n in own.items())
    got = language_model.score_documents(docs, block_bytes=block_bytes).collect()
    assert sorted(r.n_words for r in got) == sorted(map(len, texts))
    assert sorted(r.log_score for r in got) == pytest.approx(sorted(map(plain, texts)))


def test_every_shard_of_a_crowded_ring_takes_documents(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_BITS", 1)
    docs = spark.range(200).selectExpr("id as doc_id", "'x' as text")
    sizes = sharding.shard_documents(docs, 50, virtual_nodes=1).groupBy("shard").count().collect()
    assert len(sizes) == 50 and {r["count"] for r in sizes} == {4}
