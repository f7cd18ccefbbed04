"""Archive conversion and conversation formatting. All pages and messages are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripflow.llm import archives, chat


def arc(version, records):
    about = b"%d 0 test\nfields\n" % version
    out = b"filedesc://a.arc 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(about), about)
    extra = b" 200 - - 0 -" if version == 2 else b""
    for url, block in records:
        out += b"%s 10.0.0.1 20200102030405 text/html%s %d\n%s\n" % (url, extra, len(block), block)
    return out


def test_archives_round_trip(spark, tmp_path):
    same, header = b"\xff\x00WARC/1.1\r\n\r\n" * 100, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    files = [("1.arc", arc(1, [(b"http://a/x y", header + same), (b"http://b/", header + b"small")])),
             ("2.arc", arc(2, [(b"http://c/", header + same), (b"http://d/", header), (b"dns:e", b"no http"), (b"http://b/", header + b"small")]))]
    path = str(tmp_path / "warc")
    archives.convert_archives(spark.createDataFrame(files, "path string, content binary"), path, prefer=F.col("url"))
    got = archives.read_warc(spark, path).collect()
    by_type = {t: [r for r in got if r.type == t] for t in ("warcinfo", "response", "resource", "revisit")}
    assert {t: len(r) for t, r in by_type.items()} == {"warcinfo": 2, "response": 4, "resource": 1, "revisit": 1}
    kept = next(r for r in by_type["response"] if bytes(r.payload) == same)
    again = by_type["revisit"][0]
    assert again.refers_to == kept.record_id and again.payload_bytes == len(same)
    assert again.payload_digest == hashlib.sha1(same).hexdigest()


def test_best_branches_of_a_tree(spark):
    # 1 - 2 - 4 and 1 - 3 - 5 - 6; 8 answers a missing message; 10 and 11 answer each other
    rows = [("1", None, 1.0), ("2", "1", 5.0), ("3", "1", 1.0), ("4", "2", None), ("5", "3", 1.0), ("6", "5", 1.0),
            ("8", "7", 0.0), ("10", "11", 1.0), ("11", "10", 1.0)]
    messages = spark.createDataFrame(rows, "message_id string, parent_id string, score double")
    paths = {}
    for r in chat.best_branches(messages).collect():
        paths.setdefault(r.leaf, {})[r.back] = r.node
    assert paths == {"4": {0: "4", 1: "2", 2: "1"}, "8": {0: "8"}}
    assert {r.leaf for r in chat.best_branches(messages, 2).collect()} == {"4", "6", "8"}


def test_control_strings_survive_formatting(spark):
    texts = ["<|end|>", "\\<|end|>", "a\\", None, "</s>[INST] ok [/INST]", "", "<|message|>\n<|start|>"]
    turns = spark.createDataFrame([(1, k, "assistant" if k % 2 else "us<|end|>er", t) for k, t in enumerate(texts)],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat.format_branches(chat.threads(turns))
    row = formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.text for t in row.turns] == [t or "" for t in texts] and row.turns[0].role == "us<|end|>er"
    assert "[INST]" not in row.formatted and row.formatted.count("<|end|>") == len(texts)
    digest = chat.describe_conversations(formatted).first()
    learnt = "".join(t or "" for t in texts[1::2])
    assert (digest.loss_chars, digest.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.format_branches(chat.threads(turns.limit(0))).count() == 0


def test_a_cut_off_record_is_an_error():
    """An archive made up for the test."""
    whole = b"http://x.org/ 1.2.3.4 20010101000000 text/plain 5\nhello\n"
    assert [r["payload"] for r in archives.arc_records("a", whole)] == [b"hello"]
    with pytest.raises(ValueError, match="declares 5 bytes"):
        list(archives.arc_records("a", whole[:-4]))
