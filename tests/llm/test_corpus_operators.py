"""Corpus operators against brute force, on small rows that include odd ones.

All texts here are made up for the tests, including names, numbers and tokens.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm import chunk_prints, decontamination, mixing, sharding, simhash, surrogates, token_files, toxicity, url_rules, warc
from tidemark.llm.components import connected_components

DOCS = "doc_id long, text string, source string, shard string, matches int, _row int"
WORDS = "ash birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    base = [" ".join(pick.choices(WORDS, k=n)) for n in (1, 3, 12, 40, 90, 200, 5000)]
    near = [base[4] + " oak", base[4].replace("ash", "Ash"), base[5] + " pine fir"]
    return [None, "", "  \n", *base, *near, base[3], base[3], base[3], "Ünïcode wörds   ퟿ 漢字"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operators' own, a null id and a repeated row.
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "a", None, None, None), rows[5]], DOCS)


def test_shards_are_numbered_without_gaps_and_balanced(spark, docs):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text")
    rows = sharding.numbered_shards(many, 4).collect()
    slots, size = defaultdict(list), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.002 * sum(size.values()) / 4
    odd = sharding.with_shard(docs, 3)
    assert sorted(odd.columns) == sorted(docs.columns) and odd.count() == docs.count()
    assert sharding.numbered_shards(docs.limit(0), 3).count() == sharding.with_shard(docs.limit(0), 3).count() == 0


def test_a_new_shard_takes_arcs_without_moving_others(spark):
    arc = F.col("id").cast("int")
    owners = spark.range(2000).select(sharding._owner(arc, 4).alias("old"), sharding._owner(arc, 5).alias("new")).collect()
    assert all(r["new"] in (r["old"], 4) for r in owners)
    assert 300 < sum(r["new"] == 4 for r in owners) < 500


def test_targets_stop_at_the_limit(spark):
    sizes = {None: 10, "a": 1, "b": 500, "c": 300, "d": 2}
    rows = spark.createDataFrame([(str(k), k, v) for k, v in sizes.items()], "source_key string, source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows, (5, 2, 1), 3).collect()}
    names, weights, total = ["a", "b", "c", "d", None], dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2))), sum(sizes.values())
    fixed = {}
    while True:
        free = [n for n in names if n not in fixed]
        level = (total - sum(fixed.values())) / sum(weights[n] for n in free)
        over = [n for n in free if level * weights[n] > 3 * sizes[n]]
        if not over:
            break
        fixed |= {n: 3 * sizes[n] for n in over}
    assert found == pytest.approx(fixed | {n: level * weights[n] for n in free})


def test_mix_meets_targets_and_repeats_itself(spark, docs):
    many = spark.range(400).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 50 as int)) as text", "concat('s', id % 7) as source")
    taken = mixing.words_taken(mixing.mix_sources(many)).collect()
    by_target = defaultdict(int)
    for r in taken:
        assert r["taken"] <= 3 * r["size"]
        by_target[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(words - target) <= 3 for (_, target), words in by_target.items())
    again = mixing.words_taken(mixing.mix_sources(many.repartition(5))).collect()
    assert sorted(taken) == sorted(again)
    assert mixing.words_taken(mixing.mix_sources(docs)).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_small_sources_beside_a_large_one_meet_their_targets(spark):
    # One source of 60 million words; a slot is then longer than most of the others.
    large = spark.range(60).selectExpr("id as doc_id", "repeat('w ', 1000000) as text", "'m' as source")
    small = spark.range(100, 140).selectExpr("id as doc_id", "repeat('w ', cast(1 + (id - 100) * 7 as int)) as text", "concat(if(id % 2 = 0, 'a', 'z'), id) as source")
    mixed = mixing.mix_sources(large.union(small)).groupBy("source").agg(F.sum("words").alias("taken"), F.first("target").alias("target"))
    rows = mixed.collect()
    assert len(rows) == 41 and all(abs(r["taken"] - r["target"]) <= 0.5 for r in rows)


def test_url_rules_pick_the_longest_fit(spark):
    urls = [
        "http://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "http://example.org/en/2", "http://x.com/de/#a", "ftp://x.com", None, "no scheme/fr/",
        "http://notexample.org/es/", "http://b.net/?u=http://x.com/de/", "http://x.com/fr/" + "é" * 5000,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"][:6], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, url_rules.PAGE_RULES).collect()}
    assert [rows[i] for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/en/2", "org/", "allow"),
        ("x.com", "/de/", "com/de/", "block"), ("x.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notexample.org", "/es/", "org/", "allow"), ("b.net", "/", None, "allow"), ("x.com", "/fr/éé", "com/fr/", "allow"),
    ]


def _brute_groups(prints, ids, max_bits):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    rows = [r for r in simhash.near_duplicates(docs).collect() if r["doc_id"] is not None]
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["component"] for r in rows} == _brute_groups(prints, list(prints), 4)
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and simhash.near_duplicates(docs.limit(0)).count() == 0


def test_grid_finds_every_close_pair():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 2**64, 300, dtype=np.uint64)
    for a in base:
        bits = pick.choice(64, 4, replace=False)
        b = a ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))
        where, cells = simhash.grid_cells(np.array([a, b]))
        assert set(cells[where == 0]) & set(cells[where == 1])


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}


def test_decontamination_matches_every_window(spark, docs, texts):
    items = [("1", texts[7][:200]), ("2", "oak PINE-fir"), ("3", None), ("4", "!!"), ("5", "ash"), (None, texts[6])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = decontamination.with_matches(docs, benchmark).withColumn("n_hit", decontamination.words_hit()).where("doc_id is not null").collect()
    windows = defaultdict(set)
    for name, text in items:
        words = decontamination.words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(name or "")
    for r in rows:
        words, hit, names = decontamination.words_of(texts[r["doc_id"]]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= own
        assert (r["n_words"], r["n_hit"], {m["item"] for m in r["matches"] or []}) == (len(words), len(hit), names)
    assert decontamination.clean_documents(docs, benchmark.limit(0)).count() == docs.count()


def test_nearest_examples_are_exact():
    pick = random.Random(2)
    names = [w for w in WORDS if len(w) > 3]
    rare = ["rare" + a + b for a in "abcdefgh" for b in "klmnopq"]
    texts = [" ".join(pick.choices(names, k=pick.randint(1, 12)) + pick.choices(rare, k=pick.randrange(3))) for _ in range(400)]
    names = sorted(names) + rare
    terms = toxicity.Terms(names)
    postings = sorted((t, i, n) for i, text in enumerate(texts) for t, n in zip(*map(np.ndarray.tolist, terms.count(text))))
    term, example, count = np.array(postings).T
    start = np.searchsorted(term, np.arange(len(names) + 1))
    index = toxicity.NearestExamples(terms, np.linspace(1, 3, len(names)), np.arange(400), np.arange(400) % 3 == 0, start, example, count, np.empty(0))
    vectors = [index.vector(texts[i]) for i in index.ids]
    together = index.nearest([index.vector(t) for t in texts[:40]])
    alone = [index.nearest([index.vector(t)])[0] for t in texts[:40]]
    assert 0 < (index.row >= 0).sum() < len(names)
    for text, (_, near), (_, by_blocks) in zip(texts, together, alone):
        assert near == pytest.approx(by_blocks, abs=1e-5)
        at, weight = index.vector(text)
        own = dict(zip(at.tolist(), weight.tolist()))
        exact = sorted((sum(own.get(t, 0) * w for t, w in zip(a.tolist(), v.tolist())) for a, v in vectors), reverse=True)
        assert near == pytest.approx([s for s in exact if s > 0][: toxicity.NEIGHBOURS], abs=1e-5)


def test_toxicity_learns_inflected_words(spark, docs):
    pick = random.Random(3)
    rows = []
    for i in range(300):
        words = pick.choices(WORDS, k=20)
        if i % 4 == 0:
            words[3] = "grumble" + pick.choice(["s", "d", "rs"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, toxicity.labelled_examples(table, table.where("doc_id < 200")))
    right = sum((model.index.value.scores([text], model.curve)[0][0] >= 0.5) == bool(toxic) for i, text, toxic in rows if i >= 200)
    assert right == 100
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == docs.count()


def test_postings_hold_every_word_of_every_example(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "POSTINGS_AT_ONCE", 50)
    pick = random.Random(9)
    texts = {i: " ".join(pick.choices(WORDS, k=pick.randrange(30))) for i in range(90)}
    table = spark.createDataFrame([(i, text, i % 2) for i, text in texts.items()], "doc_id long, text string, toxic int")
    index = toxicity.fit(table, toxicity.labelled_examples(table, table)).index.value
    assert sorted(index.ids.tolist()) == [i for i, text in texts.items() if text]
    for term, name in enumerate(index.terms.names):
        own = slice(index.start[term], index.start[term + 1])
        found = dict(zip(index.ids[index.example[own]].tolist(), index.count[own].tolist()))
        assert found == {i: text.lower().split().count(name) for i, text in texts.items() if name in text.lower().split()}


def test_example_texts_stay_on_the_executors(spark, monkeypatch):
    rows = [(i, "oak elm " + ("grumble" if i % 2 else "maple") * (i % 3 > 0), i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    collected, collect = [], type(table).collect
    monkeypatch.setattr(type(table), "collect", lambda frame: collected.append(frame.columns) or collect(frame))
    model = toxicity.fit(table, toxicity.labelled_examples(table, table))
    assert collected and not any("text" in columns for columns in collected)
    texts = dict((i, text) for i, text, _ in rows)
    index = model.index.value
    votes = [index.vote(*index.nearest([index.vector(texts[i])], without=[at])[0]) for at, i in enumerate(index.ids.tolist())]
    assert len(votes) == 120
    for fitted, expected in zip(model.curve, toxicity.isotonic(np.array(votes), index.toxic)):
        assert fitted == pytest.approx(expected, abs=1e-4)


def _tokenizer() -> str:
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {c: i + 3 for i, c in enumerate(alphabet)} | {"oa": 300, "oak": 301, "Ġoak": 302, "Ġo": 303}
    made = Tokenizer(models.BPE(vocabulary, [("o", "a"), ("oa", "k"), ("Ġ", "oak"), ("Ġ", "o")]))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return made.to_str()


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), _tokenizer())
    rows = {r["key"]: r for r in token_files.read_token_files(files, str(tmp_path / "tokens")).collect()}
    plain, start = Tokenizer.from_str(_tokenizer()), rows[None]["n_tokens"]
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        start += len(ids) * (2 if i == 5 else 1)
    assert max(r["start"] + r["n_tokens"] for r in rows.values()) == start
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert token_files.unpack(*token_files.pack(values), len(values)).tolist() == values.tolist()


def test_pieces_encode_like_whole_texts():
    encoder, plain = token_files.PieceEncoder(_tokenizer()), Tokenizer.from_str(_tokenizer())
    parts = ["oak", "it's 12", "é漢", "--", " ", " ", "\n", "\t", "\x1c", "\x85", "\u3000"]
    pick = random.Random(4)
    texts = ["oak oak", " oak", "a  oak", "a \n oak\n", "oak ", "", None, " ", "\t x  y", *("".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(500))]
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    expected = [[*plain.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert sizes.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
    assert [len(x) for x in encoder.encode(pa.array([], pa.string()))] == [0, 0]


def test_chunk_prints_survive_an_insertion():
    text = " ".join(random.Random(9).choices(WORDS, k=3000))
    moved = text[:5000] + "something new" + text[5000:]
    own = chunk_prints.chunk_print(text)
    assert chunk_prints.containment(own, chunk_prints.chunk_print(moved)) > 0.95
    assert chunk_prints.containment(own, chunk_prints.chunk_print(text[9000:])) > 0.9
    assert chunk_prints.chunk_ends(text.encode())[-1] == len(text)
    assert chunk_prints.containment("", "") == 1 and chunk_prints.containment(own, "") == 0 and chunk_prints.chunk_print(None) == ""
    data = text.encode()[:400]
    gear = chunk_prints.gear_hashes(data)
    slow = [sum(int(chunk_prints.GEAR[data[i - k]]) << k for k in range(min(32, i + 1))) % 2**32 for i in range(400)]
    assert gear.tolist() == slow


def test_warc_round_trip_and_filters(spark, tmp_path):
    large = "é" * 60
    pages = [(1, "http://a/ b\r\nX: y", large), (0, None, large), (2, "u", "short"), (3, "u", "short"), (4, "u", None), (5, "u", "\r\n\r\nWARC/1.1\r\n" * 50), (5, "u", large)]
    warc.register(spark)
    folder = str(tmp_path / "archive")
    warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    assert sorted(bytes(r["payload"]).decode() for r in records.where("record_type = 'response'").collect()) == sorted(["", "short", "short", large, pages[5][2]])
    again = records.where("record_type = 'revisit' and target_uri is not null").collect()
    assert len(again) == 2 and all(":0:" in r["refers_to"] and r["payload"] is None and r["payload_length"] == 120 for r in again)
    assert all(r["payload"] is None for r in spark.read.format("warc").option("payload", "false").load(folder).collect())


def test_surrogates_keep_type_and_identity(spark, docs):
    texts = [
        "Write to Anna Keller (anna.k@corp.example.com) or +1 (212) 555-0147.", "ANNA KELLER, card 4111 1111 1111 1111, 4111111111111111",
        'token = "00112233445566778899aabbccddeeff" at 10.0.0.12 for Иван Петров', "Nothing here, version 3.", None, "",
    ]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").collect()
    found = {r["doc_id"]: (r["text"], r["n_entities"]) for r in rows}
    assert found[3] == (texts[3], 0) and found[4][0] is None and found[5] == ("", 0)
    name = found[0][0].split("Write to ")[1].split(" (")[0]
    assert name.upper() == found[1][0].split(",")[0] and name.split()[0] in surrogates.GIVEN_NAMES["latin", "f"]
    spaced, plain = found[1][0].split("card ")[1].split(", ")
    assert spaced.replace(" ", "") == plain and surrogates.check_digit(plain[:-1]) == plain[-1] and plain != "4111111111111111"
    assert found[2][0].split(" for ")[1].split()[0] in surrogates.GIVEN_NAMES["cyrillic", "m"]
    for i, secret in enumerate(["anna.k@corp", "4111 1111", "00112233"]):
        assert secret not in found[i][0]
    assert surrogates.with_surrogates(docs, b"key").count() == docs.count()


def test_whole_names_and_later_mentions_are_found():
    def shown(text):
        return [(text[start:end], value, part) for start, end, _, value, part in surrogates.find_entities(text)]

    assert shown("Yesterday Michael Brown's friend John F. Miller left.") == [("Michael Brown", "Michael Brown", None), ("John F. Miller", "John Miller", None)]
    assert shown("Anna Maria Keller came. Keller and Anna, or KELLER, left; a keller stayed.") == [
        ("Anna Maria Keller", "Anna Keller", None), ("Keller", "Anna Keller", 1), ("Anna", "Anna Keller", 0), ("KELLER", "Anna Keller", 1),
    ]
    assert shown("Brown met Anna-Lena Schmidt, Ludwig van der Berg and Mary Brown; I told Mary I know Tom Brown. Brown?") == [
        ("Brown", "Mary Brown", 1), ("Anna-Lena Schmidt", "Anna-Lena Schmidt", None), ("Ludwig van der Berg", "Ludwig Berg", None),
        ("Mary Brown", "Mary Brown", None), ("Mary", "Mary Brown", 0), ("Tom Brown", "Tom Brown", None), ("Brown", "Tom Brown", 1),
    ]
    assert shown("ANNA KELLER CALLED") == [("ANNA KELLER", "Anna Keller", None)]


def test_national_phone_numbers_and_short_cards_are_found():
    for text in ("212-555-0147", "01 23 45 67 89", "030 1234567", "020 7946 0958", "3782 822463 10005", "378282246310005"):
        assert [text[start:end] for start, end, *_ in surrogates.find_entities(text)] == [text]
    assert [e[3] for e in surrogates.find_entities("phone: 5550147 or tel. 612 345 678")] == ["5550147", "612345678"]
    assert surrogates.find_entities("On 01.02.2024, 12 345 678 people and 0.1234567 of 2024-01-02 12:30, ISBN 978-3-16-148410-0") == []


def test_later_mentions_get_the_same_surrogate(spark):
    table = spark.createDataFrame([(1, "Michael Brown wrote. Brown was glad, MICHAEL too."), (2, "Michael J. Brown")], "doc_id long, text string")
    first, second = [r["text"] for r in surrogates.with_surrogates(table, b"key").orderBy("doc_id").collect()]
    given, surname = second.split(" ")
    assert first == f"{given} {surname} wrote. {surname} was glad, {given.upper()} too." and "Brown" not in first


def test_clashing_surrogates_are_drawn_again(spark):
    entities = spark.createDataFrame([("ip", f"9.9.9.{i}") for i in range(40)] + [("name", f"Anna K{i}") for i in range(40)], "kind string, value string")
    rows = surrogates.distinct_surrogates(entities, b"key").collect()
    assert len({(r["kind"], r["surrogate"]) for r in rows}) == 80


def test_crowded_formats_still_get_distinct_surrogates(spark):
    # Addresses made up for the test: twenty of them share ten possible surrogates of their length.
    emails = [("email", f"{n}@{d}.com") for d in "ab" for n in range(10)]
    rows = surrogates.distinct_surrogates(spark.createDataFrame(emails, "kind string, value string"), b"key").collect()
    assert len({r["surrogate"] for r in rows}) == 20 and not {r["surrogate"] for r in rows} & {v for _, v in emails}
    assert surrogates.in_format_of("555-0147", "phone", "12345678") == "123-45678"


def test_places_and_institutes_are_no_people():
    text = "From Victoria Station to Florence Italy and the Max Planck Institute."
    assert surrogates.find_entities(text) == []


def test_every_stretch_of_the_mix_is_near_the_weights(spark):
    many = spark.range(6000).selectExpr("id as doc_id", "repeat('w ', cast(5 + id % 20 as int)) as text", "array('a', 'b', 'c')[id % 3] as source")
    order = [(r["source"], len(r["text"].split())) for r in mixing.mixed_documents(many).collect()]
    for start in range(0, len(order) - 500, 500):
        words = Counter()
        for source, size in order[start : start + 500]:
            words[source] += size
        assert [words[s] / words.total() for s in "abc"] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)


def test_mixed_documents_appear_as_often_as_they_are_taken(spark, docs):
    many = spark.range(900).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 9 as int)) as text", "if(id % 9 < 2, 'a', 'b') as source")
    taken = {r["doc_id"]: r for r in mixing.words_taken(mixing.mix_sources(many)).collect()}
    seen = Counter(r["doc_id"] for r in mixing.mixed_documents(many).collect())
    for i, r in taken.items():
        assert abs(seen[i] - r["taken"] / r["size"]) <= 0.5 and seen[i] <= len(r["slots"]) and r["slots"] == sorted(r["slots"])
    wordless = [r["doc_id"] for r in docs.where("text is null").collect()]
    assert Counter(r["doc_id"] for r in mixing.mixed_documents(docs).where("text is null").collect()) == Counter(wordless)


def test_columns_of_the_data_keep_their_values(spark):
    names = ["_arc", "_shard", "_path", "_host", "_found", "_row", "_changes", "matches", "n_words", "_copies", "_key", "_slot", "_place"]
    own = [F.concat(F.lit(name), F.col("id")).alias(name) for name in names]
    # The address is made up for this test.
    text = F.lit("write to someone@example.org about maple and oak")
    table = spark.range(20).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a").alias("source"), F.lit("http://a.org/x").alias("url"), *own)
    benchmark = spark.createDataFrame([("q", "birch " * 12)], "item_id string, text string")
    results = [
        sharding.with_shard(table, 3), url_rules.judge_urls(table, {"org/": True}), surrogates.with_surrogates(table, b"key"),
        decontamination.clean_documents(table, benchmark), mixing.mixed_documents(table),
    ]
    for result in results:
        rows = result.collect()
        assert len(rows) == 20 and all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names)


def test_long_hosts_match_rules_without_probing_every_suffix(tmp_path):
    name = url_rules.RuleTable.write(str(tmp_path), {"example.org/": False, "b.example.org/x": True, "org/": True})
    table = url_rules.RuleTable(str(tmp_path), name)
    long_host = "a." * 20_000 + "example.org"
    hosts = [long_host, "b.example.org", "badexample.org", "org", "", "example.org."]
    found = table.match(hosts, ["/", "/xyz", "/", "/", "/", "/"])
    assert found == [("example.org/", False), ("b.example.org/x", True), ("org/", True), ("org/", True), None, None]


def test_self_repeating_passages_join_into_whole_matches(monkeypatch):
    texts = [("a", "oak " * 40), ("b", "ash elm fir " * 9 + "yew"), ("c", "yew oak")]
    known = decontamination.BenchmarkSuffixes(texts, 10)
    words = ("oak " * 70 + "ash elm fir " * 12 + "yew oak " + "oak " * 9).split()
    tokens = np.array([known.vocabulary[w.encode()] for w in words])
    whole = known.find(tokens)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 7)
    assert sorted(known.find(tokens).tolist()) == sorted(whole.tolist())
    expected = set()
    for item, (_, text) in enumerate(texts):
        own = text.split()
        for i in range(len(own)):
            for j in range(len(words)):
                if own[i] == words[j] and not (i and j and own[i - 1] == words[j - 1]):
                    n = next((n for n in range(min(len(own) - i, len(words) - j)) if own[i + n] != words[j + n]), min(len(own) - i, len(words) - j))
                    if n >= min(10, len(own)):
                        expected.add((item, i, j, n))
    assert {tuple(m) for m in whole.tolist()} == expected


def test_full_cells_are_split_without_losing_links(monkeypatch):
    pick = np.random.default_rng(4)
    prints = pick.integers(0, 1 << 63, 200, np.uint64)
    prints = np.unique(np.concatenate([prints ^ np.uint64(sum(1 << int(b) for b in pick.choice(64, n, replace=False))) for n in range(5)]))

    def groups(links):
        root = {int(p): int(p) for p in prints}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return [top(int(p)) for p in prints]

    expected = groups(simhash.linked(prints, 4))
    monkeypatch.setattr(simhash, "FULL_CELL", 50)
    assert groups(simhash.linked(prints, 4)) == expected and len(set(expected)) < len(prints)


def test_words_are_the_same_for_one_byte_texts_as_for_others():
    every = "".join(f"a{chr(c)}B {chr(c)}{chr(c)} " for c in range(256))
    assert toxicity.words_of(every) == toxicity.WORD.findall(every.lower())
    assert toxicity.words_of("Œuvre ÉTÉ_2x²") == ["œuvre", "été", "x²"] and toxicity.words_of(None) == []


def test_one_byte_texts_are_cut_without_the_pattern(monkeypatch):
    monkeypatch.setattr(toxicity, "WORD", None)
    assert toxicity.words_of("Été 2025, isn't it_so?") == ["été", "isn", "t", "it", "so"]
