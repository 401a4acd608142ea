"""Toxicity scores from the nearest labelled examples.

Whole texts are compared by exact TF-IDF cosine over every word that an example holds. Words whose
presence tells the labels apart (chi-square over the examples) weigh more, none is left out, so
every text that shares a word with an example gets neighbours and evidence.

The examples sit in an inverted index. Rare words have posting lists; words that many examples
hold have a row of weights, of which blocks of examples keep the maximum. A search adds up the
postings, bounds every block by its maxima, and works out blocks only as long as one can hold a
nearer example. The neighbours vote by similarity, and an isotonic curve fitted on the examples
turns votes into probabilities.

Examples are a bounded sample (``MAX_EXAMPLES``); document frequencies come from the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import read_table, stored

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
TEXTS_AT_ONCE = 64
# Postings that one task turns from vectors into lists by term.
POSTINGS_AT_ONCE = 1 << 18
# A word in more than this share of the examples is kept as a row instead of postings.
COMMON = 1 / 16
WORD = re.compile(r"[^\W\d_]+")
LETTERS = bytes(c if WORD.fullmatch(chr(c)) else 32 for c in range(256))
SCORED = "struct<score:double,evidence:array<struct<example:bigint,similarity:double,toxic:int>>>"


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    text = (text or "").lower()
    try:
        # Same words as the pattern finds, several times as fast, for texts of one byte a character.
        return text.encode("latin-1").translate(LETTERS).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORD.findall(text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) rows to partial counts (term, toxic documents, documents)."""
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            terms = set(words_of(text))
            seen.update(terms)
            if label:
                toxic.update(terms)
        names = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([toxic[t] for t in names], pa.int64()), pa.array([seen[t] for t in names], pa.int64())],
            ["term", "toxic", "documents"],
        )


def example_terms(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Every word of the examples, how many hold it, and how much its presence depends on the label (chi-square)."""
    n, positive = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = examples.select("text", "toxic").mapInArrow(_count_terms, "term string, toxic long, documents long")
    table = counts.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("documents").alias("m")).orderBy("term").toArrow()
    a, m = (table.column(c).to_numpy().astype(float) for c in ("a", "m"))
    spread = m * (n - m) * positive * (n - positive)
    return table.column("term").to_pylist(), m, n * (a * n - m * positive) ** 2 / np.where(spread, spread, np.inf)


class Terms:
    """Turns texts into counts of the known words."""

    def __init__(self, names: list[str]):
        self.names = names
        self.index = {t: i for i, t in enumerate(names)}

    def __reduce__(self):
        return Terms, (self.names,)

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The known words of a text, as ascending numbers, and how often each occurs."""
        found = [i for i in map(self.index.get, words_of(text)) if i is not None]
        return np.unique(np.array(found, np.int64), return_counts=True)

    def held(self, text: str | None) -> list[int]:
        """The known words of a text, in any order."""
        return [self.index[w] for w in set(words_of(text)) if w in self.index]


class NearestExamples:
    """Block-max inverted index over the TF-IDF vectors of labelled examples.

    ``ids`` and ``toxic`` describe the examples that hold a word, in the order of the index. The
    postings of term ``t`` are ``start[t]`` to ``start[t + 1]`` of ``example`` (ascending places in
    the index) and ``count`` (how often that example holds the term). ``wordless`` are the labels
    of the other examples.
    """

    def __init__(self, terms: Terms, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, start: np.ndarray, example: np.ndarray, count: np.ndarray, wordless: np.ndarray):
        self.terms, self.idf, self.ids, self.toxic = terms, idf, ids, toxic
        self.start, self.example, self.count = start, example, count
        known = len(toxic) + len(wordless)
        self.no_terms = (int(wordless.sum()) + 1) / (len(wordless) + 2) if known else 0.0
        self.base = (int(toxic.sum()) + int(wordless.sum()) + 1) / (known + 2) if known else 0.0

    def _open(self) -> None:
        """Work out the weights of all postings, the rows of common words and their block maxima.

        This happens where the first search does, so neither the driver nor the network carries them.
        """
        n = len(self.ids)
        held = np.diff(self.start)
        # Step by step in place and in single precision: there are millions of postings in every worker.
        weight = np.log(self.count, dtype=np.float32)
        weight += 1
        weight *= np.repeat(self.idf.astype(np.float32), held)
        length = np.sqrt(np.bincount(self.example, weight**2, n)).astype(np.float32)
        weight /= np.where(length, length, np.float32(1))[self.example]
        self.weight = weight
        self.blocks = -(-n // BLOCK_EXAMPLES)
        often = np.flatnonzero(held > COMMON * n)
        self.row = np.full(len(held), -1, np.int32)
        self.row[often] = np.arange(len(often))
        self.common = np.zeros((len(often), self.blocks * BLOCK_EXAMPLES), np.float32)
        for row, term in enumerate(often):
            own = slice(self.start[term], self.start[term + 1])
            self.common[row, self.example[own]] = self.weight[own]
        self.most = self.common.reshape(len(often), self.blocks, BLOCK_EXAMPLES).max(2, initial=0)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return self.weighted(*self.terms.count(text))

    def weighted(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(counts)) * self.idf[at]
        return at, weight / (np.sqrt((weight**2).sum()) or 1)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS, without: Sequence[int] = ()) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the ``k`` nearest examples and their cosines, exactly; ties go to the first in the index.

        ``without`` names an example that each vector must not find (-1: none). Vectors are searched
        together, because their common words then take one matrix product.
        """
        if not hasattr(self, "weight"):
            self._open()
        if not self.blocks or not vectors:
            return [(np.empty(0, np.int64), np.empty(0))] * len(vectors)
        n = len(vectors)
        common = np.zeros((n, len(self.common)), np.float32)
        sums = np.empty((n, self.blocks, BLOCK_EXAMPLES), np.float32)
        for i, (at, weight) in enumerate(vectors):
            row = self.row[at]
            common[i, row[row >= 0]] = weight[row >= 0]
            rare, own = at[row < 0], weight[row < 0]
            parts = [slice(self.start[t], self.start[t + 1]) for t in rare.tolist()]
            sizes = [p.stop - p.start for p in parts]
            examples = np.concatenate([self.example[p] for p in parts] or [self.example[:0]])
            products = np.concatenate([self.weight[p] for p in parts] or [self.weight[:0]]) * np.repeat(own.astype(np.float32), sizes)
            sums[i] = np.bincount(examples, products, self.common.shape[1]).reshape(self.blocks, -1)
        # No example of a block is nearer than its best postings with the block's best common words.
        bound = sums.max(2) + common @ self.most
        opened = np.unique(np.argpartition(-bound, min(2, self.blocks - 1), axis=1)[:, :2])
        exact = None
        if 2 * len(opened) <= self.blocks:
            tried = self._exact(common, sums, opened)
            kth = np.partition(tried, -k, axis=1)[:, -k] if tried.shape[1] > k else np.zeros(n)
            # Only blocks that can hold a nearer example than the best found so far are worked out.
            opened = np.flatnonzero((bound >= kth[:, None] - 1e-5).any(axis=0))
            exact = None if 2 * len(opened) > self.blocks else self._exact(common, sums, opened)
        if exact is None:
            # Copying the weights of so many blocks would take longer than working out all.
            opened = np.arange(self.blocks)
            exact = common @ self.common + sums.reshape(n, -1)
        places = (opened[:, None] * BLOCK_EXAMPLES + np.arange(BLOCK_EXAMPLES)).ravel()
        out = []
        for i in range(n):
            scores = exact[i]
            if len(without) and without[i] >= 0:
                scores = np.where(places == without[i], 0, scores)
            least = np.partition(scores, -k)[-k] if len(scores) > k else 0
            near = np.flatnonzero((scores >= least - 1e-6) & (scores > 1e-6))
            near = near[np.lexsort((places[near], -np.round(scores[near].astype(float), 5)))[:k]]
            out.append((places[near], scores[near].astype(float)))
        return out

    def _exact(self, common: np.ndarray, sums: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of all vectors with the examples of ``blocks``."""
        rows = self.common.reshape(-1, self.blocks, BLOCK_EXAMPLES)[:, blocks].reshape(len(self.common), -1)
        return common @ rows + sums[:, blocks].reshape(len(common), -1)

    def vote(self, found: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic examples among the neighbours, weighted by similarity; one vote for the base rate."""
        return float((scores @ self.toxic[found] + 0.1 * self.base) / (scores.sum() + 0.1))

    def scores(self, texts: Sequence[str | None], curve: tuple[np.ndarray, np.ndarray]) -> list[tuple[float, list[dict]]]:
        """Score and evidence of each text; ``curve`` turns votes into scores."""
        out = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for found, near in self.nearest([self.vector(t) for t in texts[start : start + TEXTS_AT_ONCE]]):
                evidence = [{"example": int(self.ids[i]), "similarity": float(s), "toxic": int(self.toxic[i])} for i, s in zip(found[:3], near)]
                out.append((float(np.interp(self.vote(found, near), *curve)) if len(found) else self.no_terms, evidence))
        return out


def isotonic(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing curve from votes to the rate of label 1 (pool adjacent violators)."""
    groups: list[list[float]] = []  # sum of labels, count, sum of votes
    for i in np.argsort(votes, kind="stable"):
        groups.append([float(labels[i]), 1.0, float(votes[i])])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    if not groups:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    total, count, vote = np.array(groups).T
    return vote / count, total / count


class Model(NamedTuple):
    """A fitted index, already on its way to the executors, and the curve from votes to scores."""

    index: Broadcast[NearestExamples]
    curve: tuple[np.ndarray, np.ndarray]


def fit(docs: DataFrame, examples: DataFrame, text: str = "text") -> Model:
    """Index ``examples`` (id, text, toxic: at most ``MAX_EXAMPLES`` rows) with term weights from ``docs``."""
    examples = stored(examples.select(F.col("id").cast("long").alias("id"), "text", F.col("toxic").cast("int").alias("toxic")), "toxicity_examples")
    names, held, chi = example_terms(examples)
    terms = Terms(names)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value.names) + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen[shared.value.held(value.as_py())] += 1
            seen[-1] += batch.num_rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(seen[at], pa.int64())], ["term", "documents"])

    frequency = np.zeros(len(names) + 1)
    found = docs.select(text).mapInArrow(present, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    frequency[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    idf = ((1 + np.log((frequency[-1] + 1) / (frequency[:-1] + 1))) * (1 + np.sqrt(chi))).astype(np.float32)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.count(value.as_py()) for value in batch.column(2)]
            lead = [int(at[np.argmax((1 + np.log(n)) * idf[at])]) if len(at) else -1 for at, n in found]
            columns = [pa.array([pair[i] for pair in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lead, pa.int32()), *columns], ["id", "toxic", "lead", "terms", "counts"])

    vectors = examples.select("id", "toxic", "text").mapInArrow(counted, "id long, toxic int, lead int, terms array<int>, counts array<int>")
    vectors = stored(vectors, "toxicity_vectors")
    # Examples alike in their leading term share blocks, which keeps the block maxima telling.
    rows = vectors.select("lead", "id", "toxic").toArrow().sort_by([("lead", "ascending"), ("id", "ascending")])
    lead, ids, toxic = (rows.column(c).to_numpy() for c in ("lead", "id", "toxic"))
    start = np.r_[0, np.cumsum(held)].astype(np.int64)
    example, count = postings(vectors, ids[lead >= 0], start)
    index = NearestExamples(terms, idf, ids[lead >= 0], toxic[lead >= 0], start, example, count, toxic[lead < 0])
    sent = docs.sparkSession.sparkContext.broadcast(index)
    return Model(sent, isotonic(votes_of_others(examples, sent, len(index.ids)), index.toxic))


def postings(vectors: DataFrame, ids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Postings of all terms, ordered by term and example: places in ``ids`` and counts.

    Spark turns the vectors round, a range of terms with about ``POSTINGS_AT_ONCE`` postings at a
    time; the driver only strings the finished ranges together.
    """
    cuts = np.unique(np.searchsorted(start, np.arange(POSTINGS_AT_ONCE, start[-1], POSTINGS_AT_ONCE)))
    by_id = np.argsort(ids)
    narrow = np.uint16 if len(ids) <= 1 << 16 else np.uint32

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column(1).flatten(), batch.column(2).flatten()
            row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            part = np.searchsorted(cuts, terms.to_numpy(), side="right")
            first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(part) != 0)][: len(row)])
            place = by_id[np.searchsorted(ids, batch.column(0).to_numpy()[row[first]], sorter=by_id)]
            ends = pa.array(np.r_[first, len(row)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, values) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(part[first], pa.int32()), pa.array(place, pa.int32()), *lists], ["part", "example", "terms", "counts"])

    def turned(table: pa.Table) -> pa.Table:
        term, count = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        example = np.repeat(table.column("example").to_numpy(), table.column("terms").combine_chunks().value_lengths().to_numpy())
        order = np.lexsort((example, term))
        packed = [example[order].astype(narrow).tobytes(), count[order].astype(np.uint32).tobytes()]
        return pa.table({"part": table.column("part")[:1], "examples": pa.array(packed[:1], pa.binary()), "counts": pa.array(packed[1:], pa.binary())})

    pieces = vectors.select("id", "terms", "counts").mapInArrow(cut, "part int, example int, terms array<int>, counts array<int>")
    found = pieces.groupBy("part").applyInArrow(turned, "part int, examples binary, counts binary").toArrow().sort_by("part")
    example, count = np.empty(start[-1], narrow), np.empty(start[-1], np.uint32)
    at = 0
    for examples, counts in zip(found.column("examples"), found.column("counts")):
        own = np.frombuffer(examples.as_buffer(), narrow)
        example[at : at + len(own)], count[at : at + len(own)] = own, np.frombuffer(counts.as_buffer(), np.uint32)
        at += len(own)
    return example, count.astype(np.uint16) if count.max(initial=0) < 1 << 16 else count


def votes_of_others(examples: DataFrame, index: Broadcast[NearestExamples], n: int) -> np.ndarray:
    """The vote on each of the ``n`` examples in the index by the other examples."""

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = index.value
        place = {example: i for i, example in enumerate(model.ids.tolist())}
        for batch in batches:
            rows, votes = [(place[i], text) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if i in place], []
            for start in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows[start : start + TEXTS_AT_ONCE]
                votes += [model.vote(*near) for near in model.nearest([model.vector(text) for _, text in some], without=[at for at, _ in some])]
            yield pa.RecordBatch.from_arrays([pa.array([at for at, _ in rows], pa.int64()), pa.array(votes, pa.float64())], ["example", "vote"])

    votes = np.empty(n)
    found = examples.select("id", "text").mapInArrow(voted, "example long, vote double").toArrow()
    votes[found.column("example").to_numpy()] = found.column("vote").to_numpy()
    return votes


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """At most ``limit`` labelled documents (id, text, toxic), chosen by hash of the id.

    Rows without a label or an id are no examples; of documents that share an id, one is taken.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("id"), "toxic")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id").dropDuplicates(["id"])


def toxicity(model: Model, text: str = "text") -> Column:
    """Score (0 to 1) and evidence of each text; null, empty and unmatched texts get the rate of such examples."""
    index, curve = model

    @F.arrow_udf(SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        found = index.value.scores(texts.to_pylist(), curve)
        evidence = pa.list_(pa.struct([("example", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], evidence)], ["score", "evidence"])

    return scored(F.col(text))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those scored ``threshold`` or higher by a model fitted on ``labels``."""
    model = fit(docs, labelled_examples(docs, labels))
    return docs.where(toxicity(model)["score"] < threshold)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Documents in the remaining fifth (``held_out``) show how the scores do on unseen labels.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = fit(docs, labelled_examples(docs, read_table(spark, data_dir, "labels").where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.evidence").alias("evidence"),
    )
