"""Merkle manifest, conversation trie and license scan against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import license_scan
from tidemark.llm.conversation_trie import prefix_trie
from tidemark.llm.merkle import folded, proof_digest, record_digest, with_proofs


@pytest.fixture(autouse=True, scope="module")
def many_stretches(spark):
    # Small inputs stay in several partitions, so that groups are cut by range boundaries.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for level in levels[:-1]:
        start = place // 8 * 8
        steps.append(("".join(level[start:place]), "".join(level[place + 1 : start + 8])))
        place //= 8
    return steps


def test_manifest_equals_a_tree_built_in_python(spark):
    # One large group, single rows, a null group beside an empty name, a null and a repeated key.
    rows = [(i, "en", f"text {i}", 1) for i in range(150)] + [(500, "", "é", 1), (501, None, None, 2), (502, None, "", 3), (503, "zz", "x", 4)]
    rows += [(None, "en", "no key", 5), rows[3], (7, "en", "other text", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int").withColumn("leaf", record_digest(["doc_id", "lang", "text"]))
    proven = with_proofs(docs, "leaf", "doc_id", "lang")
    assert sorted(proven.columns) == sorted([*docs.columns, "subroot", "steps"])
    got = sorted(map(tuple, proven.select("leaf", "subroot", "root", proof_digest("steps"), folded("leaf", "steps")).collect()))

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for key, lang, text, _ in rows:
        groups.setdefault(lang, []).append(((key is not None, key or 0), sha("".join(map(field, (key, lang, text))))))
    names = sorted(groups, key=lambda n: (n is not None, n or ""))
    trees = {n: tree([leaf for _, leaf in sorted(groups[n])]) for n in names}
    top = tree([trees[n][-1][0] for n in names])
    want = []
    for i, name in enumerate(names):
        for place, leaf in enumerate(trees[name][0]):
            steps = siblings(trees[name], place) + siblings(top, i)
            want.append((leaf, trees[name][-1][0], top[-1][0], sha("".join(a + b for a, b in steps)), top[-1][0]))
    assert got == sorted(want)


def test_manifest_notices_a_changed_row_and_takes_an_empty_table(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = with_proofs(docs, "leaf", "doc_id", "lang")
    now = F.when(F.col("doc_id") == 9, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    failing = proven.where(folded(now, "steps") != F.col("root")).collect()
    assert [r["doc_id"] for r in failing] == [9]
    assert with_proofs(docs.limit(0), "leaf", "doc_id", "lang").count() == 0


def trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], sha(ends)))
    return sorted(out, key=repr)


def test_trie_equals_one_built_in_python(spark):
    pick = random.Random(3)
    # Few distinct turns, so that openings are shared; many copies of one conversation; a long one.
    said = [("user", "a b"), ("user", "a  b c"), ("assistant", ""), ("", "userx"), ("user", "x y")]
    convs = {i: [pick.choice(said) for _ in range(pick.randrange(6))] for i in range(120)}
    convs |= {i: [said[0], said[1]] for i in range(1000, 2500)} | {5000: [said[0], *[said[i % 5] for i in range(300)]]}
    rows = [(c, i or None, *turn, "x") for c, turns in convs.items() for i, turn in enumerate(turns)]
    rows = [(c, i, role or None, text or None, x) for c, i, role, text, x in rows] + [(None, 1, "user", "left out", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns.repartition(7), ids).collect()), key=repr)
    assert got == trie_rows(convs)
    assert prefix_trie(turns.limit(0)).count() == 0


TEXTS = [
    None, "", "All rights reserved.", "ALL RIGHTS, reserved all rights reserved", "all rights are reserved", "CC BY 4.0 cc-by cc_by ccby", "GNU General Public License, version 3",
    "the General Public License general public", "Released under the MIT license", "permission is hereby granted, free of charge, to nobody", "écc by", "by cc by cc", "İ cc by",
]


def test_licenses_equal_a_plain_search(spark, monkeypatch):
    texts = [*TEXTS, "word " * 3000 + "all rights reserved " * 50 + "and " * 40 + "cc by"]
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = {r["doc_id"]: r for r in license_scan.with_licenses(docs).collect()}
    index = license_scan.notice_index(docs)
    # Cut into small blocks, a text gives the same places.
    monkeypatch.setattr(license_scan, "BLOCK_BYTES", 100)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places, labels = [], set()
        for label, phrase in (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")):
            phrase = phrase.split()
            found = [j for j in range(len(words)) if words[j : j + len(phrase)] == phrase]
            places += found
            labels |= {label} if found else set()
        row = rows[i or None]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and set(labels) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
        n, again, every, _ = license_scan.scan(text, index)
        assert (n, sorted(p for at in again.values() for p in at), every - {""}) == (len(words), sorted(places), set(filter(None, row["labels"].split(","))))
    assert rows[6]["labels"] == "gpl,gpl-3.0" and rows[8]["labels"] == "mit"
    assert license_scan.with_licenses(docs.limit(0)).count() == 0
