"""License notices in texts, found through an index of their rare words and positions.

Each notice has a key phrase that must stand in full. Of its words, the two that fewest documents
hold are looked up in a text; where both stand as far apart as in the notice, the whole phrase is
verified, and the notice's other words are compared at the places they should have. Every place
of a phrase holds its rare words, so none is missed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.license_notices import NOTICES, PHRASES
from tidemark.llm.storage import read_table

# Upper-case ASCII letters become lower-case ones; other ASCII that is neither letter nor digit separates words.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Bytes of a text that are cut into words at once.
BLOCK_BYTES = 4 << 20


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    phrase: list[bytes]
    phrase_at: int
    # The phrase's two rarest words, as places in the phrase.
    rare: tuple[int, int]
    weights: list[float]
    marks: bool


def word_blocks(text: str) -> Iterator[list[bytes]]:
    """The words of a text, in blocks that keep a very long text from filling the memory."""
    data = text.encode().translate(TO_WORDS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def document_frequencies(docs: DataFrame, text: str, words: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Number of documents, and for each of ``words`` how many hold it; every document counts."""
    wanted = frozenset(w.encode() for w in words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held[""] += batch.num_rows
            for value in batch.column(0):
                found = set()
                for block in word_blocks(value.as_py() or ""):
                    found |= wanted.intersection(block)
                held.update(w.decode() for w in found)
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    # One row per word of the notices comes back, however large the corpus.
    found = {r["word"]: r["n"] for r in docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found.pop("", 0), found


def notice_index(docs: DataFrame, text: str = "text", notices=tuple(NOTICES), phrases=tuple(PHRASES)) -> list[Notice]:
    """The notices with the inverse document frequency of their words in ``docs``."""
    every = [(*n, False) for n in notices] + [(*p, True) for p in phrases]
    total, held = document_frequencies(docs, text, sorted({w for _, words, _, _ in every for w in words.split()}))
    idf = lambda word: math.log((total + 1) / (held.get(word, 0) + 1)) + 1e-9
    index = []
    for label, words, phrase, marks in every:
        words, phrase = words.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        rarest = sorted(range(len(phrase)), key=lambda i: (-idf(phrase[i]), i))
        weights = [idf(w) for w in words]
        index.append(Notice(label, [w.encode() for w in words], [w.encode() for w in phrase], at, (rarest[0], rarest[min(1, len(rarest) - 1)]), [w / sum(weights) for w in weights], marks))
    return index


def scan(text: str | None, index: list[Notice]) -> tuple[int, dict[str, list[int]], set[str], float]:
    """Words of a text, places of each marking phrase by label, all labels, and the best notice's share found in place."""
    looked_up = {n.phrase[i] for n in index for i in n.rare}
    reach = max(len(n.words) for n in index)
    places: dict[str, list[int]] = defaultdict(list)
    labels, best = set(), 0.0
    words, first, settled, total = [], 0, 0, 0
    blocks = word_blocks(text or "")
    block = next(blocks, None)
    while block is not None:
        words += block
        total += len(block)
        block = next(blocks, None)
        # A phrase too close to the end of what is read so far waits for the next block.
        until = total if block is None else total - reach
        if looked_up.intersection(words):
            at = defaultdict(set)
            for i, word in enumerate(words):
                if word in looked_up:
                    at[word].add(i)
            for notice in index:
                one, two = notice.rare
                starts = {i - one for i in at[notice.phrase[one]]} & {i - two for i in at[notice.phrase[two]]}
                for start in sorted(starts):
                    if not settled <= first + start < until or start < 0 or words[start : start + len(notice.phrase)] != notice.phrase:
                        continue
                    labels.add(notice.label)
                    if notice.marks:
                        places[notice.label].append(first + start)
                    begin = start - notice.phrase_at
                    best = max(best, sum(w for i, w in enumerate(notice.weights) if 0 <= begin + i < len(words) and words[begin + i] == notice.words[i]))
        settled = max(settled, until)
        drop = max(0, settled - reach - first)
        words, first = words[drop:], first + drop
    return total, places, labels, min(best, 1.0)


SCANNED = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def with_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, its words and the license notices it holds.

    ``n_base`` counts the places of the marking phrases, ``first_word`` and ``last_word`` are the
    first and last of these places (null if none), ``base_labels`` their labels; ``labels`` has those of
    all notices too, and ``score`` is the weighted share of the best notice's words found in place
    (0 without a notice). A null text has no words. Repeated rows and null keys each give a row.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    index = notice_index(rows, "_text")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                n, places, labels, score = scan(value.as_py(), index)
                starts = [p for at in places.values() for p in at]
                found.append((n, len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(places)), ",".join(sorted(labels)), score))
            columns = list(zip(*found)) or [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], [key, *[s.split()[0] for s in SCANNED.split(", ")]])

    return rows.mapInArrow(scanned, f"`{key}` {rows.schema[0].dataType.simpleString()}, {SCANNED}")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents."""
    return with_licenses(read_table(spark, data_dir, "documents"))
