"""SimHash near-duplicate detection by segment bit counts.

A fingerprint is embedded as the bit counts of its two-bit segments. Flipping one bit moves one
count by one, so the Manhattan distance of two embeddings never exceeds the Hamming distance of
the fingerprints. The 32 counts form two halves; two fingerprints within ``MAX_BITS`` = 4 are
within 2 in at least one half, and then some grid cell lies within 1 of both. Every distinct
fingerprint is therefore filed under its own cell and the adjacent ones in either half, and
fingerprints that share a cell are verified bit by bit.

Copies share a fingerprint and are joined in as one. Within a cell, linked fingerprints are found
by a search that drops each one as soon as it is reached: a dense group of near copies costs a
few passes and yields one link per member, never all pairs. Cells that hold very many fingerprints
are split by stretches of equal bits first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import read_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASHES_AT_ONCE = 1 << 16
# Cells with more fingerprints are split before they are compared one by one.
FULL_CELL = 4096


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of word shingles; 0 without words.

    A-Z is lower-cased, words are split at ASCII white space, a text of fewer than ``width``
    words is one shingle. A bit is set when over half the shingle hashes (XXH64, seed 42) set it.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter((hashed(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``fingerprint`` (the 64 bits as a signed number)."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", prints(F.col(text)))


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells each fingerprint is filed under: (index into ``prints``, cell).

    A cell packs 16 segment counts into two bits each, with the half in bit 32.
    """
    low = np.uint64(0x5555555555555555)
    counts = (prints & low) + ((prints >> np.uint64(1)) & low)
    where, cells = [], []
    for half in (0, 1):
        own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        tag = half << 32
        where.append(np.arange(len(prints)))
        cells.append(own + tag)
        for segment in range(16):
            count = own >> (2 * segment) & 3
            for step, fits in ((1, count < 2), (-1, count > 0)):
                at = np.flatnonzero(fits)
                where.append(at)
                cells.append(own[at] + step * (1 << 2 * segment) + tag)
    return np.concatenate(where), np.concatenate(cells)


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members of one cell as their pairwise distances do.

    A full cell is first split by the bits themselves: of ``max_bits + 1`` equal stretches of bits,
    two close fingerprints agree in at least one.
    """
    if len(prints) <= FULL_CELL:
        return searched(prints, max_bits)
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    links = set()
    for low, high in zip(edges, edges[1:]):
        part = prints << np.uint64(64 - high) >> np.uint64(64 - high + low)
        order = np.argsort(part, kind="stable")
        for alike in np.split(prints[order], np.flatnonzero(np.diff(part[order])) + 1):
            if len(alike) > 1:
                links.update(searched(alike, max_bits))
    return list(links)


def searched(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links found by following each fingerprint to all close ones not reached before."""
    links, waiting = [], prints
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            own = reached.pop()
            near = np.bitwise_count(waiting ^ own) <= max_bits
            if near.any():
                found = waiting[near]
                links += [(int(own), int(x)) for x in found]
                reached += list(found)
                waiting = waiting[~near]
    return links


def _file_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        where, cells = grid_cells(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(prints[where])], ["cell", "fingerprint"])


def _link_cells(max_bits: int):
    def link(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(cells)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(cells)]
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        links = set(zip(prints[pairs].tolist(), prints[pairs + 1].tolist()))
        for i in np.flatnonzero(ends - starts > 2):
            links.update(linked(prints[starts[i] : ends[i]], max_bits))
        found = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            cells = np.r_[kept[0], batch.column(0).to_numpy()]
            prints = np.r_[kept[1], batch.column(1).to_numpy().view(np.uint64)]
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if whole:
                yield link(cells[:whole], prints[:whole])
            kept = [cells[whole:], prints[whole:]]
        if len(kept[0]):
            yield link(*kept)

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component): documents linked, directly or in steps, share a component.

    ``component`` is the smallest key of the group. Texts without words, null ones included, have
    fingerprint 0 and are linked like any other. Rows without a key are grouped but never name a
    component. ``max_bits`` may be up to 4, the distance the grid is built for.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    prints = stored(with_fingerprint(docs.select(key, text), text, width).select(F.col(key).alias("key"), "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct_fingerprints")
    filed = distinct.select("fingerprint").mapInArrow(_file_in_cells, "cell long, fingerprint long")
    links = filed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(max_bits), "a long, b long")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("key").alias("component"))
    components = grouped.join(smallest, "root").select("fingerprint", "component")
    return prints.join(components, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest key.

    Rows without a key stay; of rows that repeat a key, all stay or none.
    """
    found = near_duplicates(docs, key=key, **options)
    others = found.where(F.col("component") < F.col(key)).select(F.col(key).alias("_key")).distinct()
    return docs.join(others, docs[key] == others["_key"], "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
