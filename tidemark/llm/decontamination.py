"""Benchmark decontamination with suffix arrays over the training text.

Each task builds suffix arrays over blocks of its documents and looks up every suffix of the
benchmark items in them by binary search. Stretches that match run on as long as the words agree,
which gives the longest verbatim matches with their places in both texts.

The arrays hold the suffixes that can begin a match: positions followed by at least as many
benchmark words as the shortest window has. All others differ from every benchmark suffix within
that many words, so leaving them out changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.columns import free_names
from tidemark.llm.storage import read_table

WINDOW_WORDS = 10
# Benchmark text sent to the tasks at once; a larger benchmark is searched in several passes.
BENCHMARK_BLOCK_BYTES = 4 << 20
# Document text per suffix array.
TRAINING_BLOCK_BYTES = 16 << 20
# Pairs of equal windows that are joined into longer matches at once.
PAIRS_AT_ONCE = 1 << 20

# A-Z to a-z; every other ASCII character but digits and a-z separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
MATCHES = T.ArrayType(
    T.StructType([
        T.StructField("item", T.StringType()), T.StructField("item_word", T.IntegerType()),
        T.StructField("doc_word", T.IntegerType()), T.StructField("words", T.IntegerType()),
    ])
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of a-z, 0-9 and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def suffix_order(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the ``depth`` tokens that follow (prefix doubling)."""
    rank = tokens.astype(np.int64)
    order, span = np.argsort(rank[starts], kind="stable"), 1
    while span < depth:
        ahead = np.zeros_like(rank)
        ahead[:-span] = rank[span:] if span < len(rank) else 0
        pair = rank * (int(rank.max(initial=0)) + 1) + ahead
        kinds, rank = np.unique(pair, return_inverse=True)
        # Rank 0 stays the end of a text.
        rank = rank + (kinds[0] != 0 if len(kinds) else 0)
        span *= 2
        order = np.argsort(rank[starts], kind="stable")
        if len(kinds) == len(rank):
            break
    return starts[order]


class BenchmarkSuffixes:
    """The suffixes of some benchmark items that are long enough to hold a window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str] = []
        item_of, word_of, length, heads, width = [], [], [], [], []
        self.shortest, self.longest = window, 1
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if not ids:
                continue
            size = min(window, len(ids))
            self.shortest, self.longest = min(self.shortest, size), max(self.longest, len(ids))
            for i in range(len(ids) - size + 1):
                item_of.append(len(self.names))
                word_of.append(i)
                length.append(size)
                heads.append(ids[i : i + size] + [0] * (window - size))
            self.names.append(name)
            width.append(size)
        self.width = np.array(width, np.int64)
        self.item, self.word, self.length = (np.array(x, np.int64) for x in (item_of, word_of, length))
        self.heads = np.array(heads, np.int32).reshape(-1, window)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Longest matches in ``tokens`` (0 between texts): rows of item, item word, place, words."""
        none = np.empty((0, 4), np.int64)
        if not len(self.heads) or not len(tokens):
            return none
        ends = np.flatnonzero(np.r_[tokens, 0] == 0)
        places = np.arange(len(tokens))
        room = ends[np.searchsorted(ends, places)] - places
        keep = np.flatnonzero(room >= self.shortest)
        if not len(keep):
            return none
        # Only stretches of benchmark words take part in sorting; a 0 still ends each of them.
        near = np.zeros(len(tokens) + 1, bool)
        near[:-1] = room > 0
        first = np.flatnonzero(near[:-1] & ~np.r_[False, near[:-2]])
        for start in first[room[first] < self.shortest]:
            near[start : start + room[start]] = False
        near[1:] |= near[:-1].copy()
        old = np.flatnonzero(near)
        text = np.r_[tokens, 0][old]
        begins = np.searchsorted(old, keep)
        array = suffix_order(text, begins, min(self.longest, len(text)))
        low, high = self._bound(text, array, False), self._bound(text, array, True)
        hits = high - low
        upto = np.cumsum(hits)
        matches, begin = [none], 0
        # A passage that repeats itself pairs each of its windows with many places. Pairs are joined
        # a part at a time, because what they join into is far smaller than they are.
        while begin < len(hits):
            end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + PAIRS_AT_ONCE, side="right")))
            own = hits[begin:end]
            suffix = np.repeat(np.arange(begin, end), own)
            at = old[array[np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(low[begin:end], own)]]
            matches.append(self._joined(np.stack([self.item[suffix], self.word[suffix], at, self.length[suffix]], axis=1)))
            begin = end
        return self._joined(np.concatenate(matches)) if len(matches) > 2 else matches[-1]

    def _bound(self, text: np.ndarray, array: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of every suffix head: where its matches begin, or end, in the array."""
        width = self.heads.shape[1]
        padded = np.r_[text, np.zeros(width, text.dtype)]
        span = np.arange(width)
        counted = span < self.length[:, None]
        low, high = np.zeros(len(self.heads), np.int64), np.full(len(self.heads), len(array))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            there = padded[array[np.minimum(middle, len(array) - 1)][:, None] + span]
            apart = np.where(counted, there - self.heads, 0)
            sign = np.sign(apart[np.arange(len(apart)), (apart != 0).argmax(axis=1)])
            right = open_ & ((sign <= 0) if after else (sign < 0))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    def _joined(self, matches: np.ndarray) -> np.ndarray:
        """Matches (item, item word, place, words) whose windows follow each other in both texts, made one."""
        item, word, at, size = matches.T
        order = np.lexsort((at, at - word, item))
        item, word, at, size = matches[order].T
        # Where the next window of the same match would begin.
        following = at + size - self.width[item] + 1
        new = np.r_[True, (np.diff(item) != 0) | (np.diff(at - word) != 0) | (at[1:] != following[:-1])][: len(item)]
        starts = np.flatnonzero(new)
        last = np.r_[starts[1:], len(item)][: len(starts)] - 1
        return np.stack([item[starts], word[starts], at[starts], at[last] + size[last] - at[starts]], axis=1)


def _search(suffixes, text_at: int, matches_at: int):
    """Arrow mapper that appends matches to each row's list and counts its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = suffixes.value
        for whole in batches:
            texts = whole.column(text_at)
            step = max(1, int(whole.num_rows * TRAINING_BLOCK_BYTES // max(texts.nbytes, 1)))
            for start in range(0, whole.num_rows, step):
                yield found_in(known, whole.slice(start, step))

    def found_in(known: BenchmarkSuffixes, batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, begins, counts, begin = [], [], [], 0
        for text in batch.column(text_at):
            words = words_of(text.as_py())
            ids = np.zeros(len(words) + 1, np.int64)
            ids[:-1] = np.fromiter((known.vocabulary.get(w, 0) for w in words), np.int64, len(words))
            parts.append(ids)
            begins.append(begin)
            counts.append(len(words))
            begin += len(ids)
        found = known.find(np.concatenate(parts) if parts else np.empty(0, np.int64))
        doc = np.searchsorted(np.array(begins, np.int64), found[:, 2], side="right") - 1
        lists = [x or [] for x in batch.column(matches_at).to_pylist()]
        for row, (item, word, place, size) in zip(doc.tolist(), found.tolist()):
            lists[row].append({"item": known.names[item], "item_word": word, "doc_word": place - begins[row], "words": size})
        columns = list(batch.columns)
        columns[matches_at] = pa.array(lists, batch.schema.field(matches_at).type)
        columns[matches_at + 1] = pa.array(counts, pa.int64())
        return pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text", item_id: str = "item_id", item_text: str = "text", into: tuple[str, str] = ("n_words", "matches")) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the longest verbatim matches with benchmark items.

    A match has at least ``window`` words; an item with fewer words must match whole. Each gives
    the item, its first word in the item and in the document, and its number of words. Null or
    wordless texts and items match nothing; an item without an id is named by the empty string.
    ``into`` names the two new columns; input columns of those names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("body")).where("body is not null")
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = size // BENCHMARK_BLOCK_BYTES + 1
    n_words, matches = into
    frame = docs.drop(n_words, matches).withColumn(matches, F.lit(None).cast(MATCHES)).withColumn(n_words, F.lit(0).cast("long"))
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(passes)) == part).collect()
        known = spark.sparkContext.broadcast(BenchmarkSuffixes([(r["name"], r["body"]) for r in rows], window))
        frame = frame.mapInArrow(_search(known, frame.columns.index(text), frame.columns.index(matches)), frame.schema)
    return frame


def words_hit() -> Column:
    """Number of document words inside any match (matches may overlap)."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("hit"))
    total = F.aggregate(
        spans, start,
        lambda s, x: F.struct(
            F.greatest(s["upto"], x["b"]).alias("upto"),
            (s["hit"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["upto"], x["a"]))).alias("hit"),
        ),
    )
    return total["hit"]


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    into = free_names(docs, "n_words", "matches")
    return with_matches(docs, benchmark, into=tuple(into), **options).where(F.size(into[1]) == 0).select(docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"),
    )
