"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Every file stores the rank of each id among the ids it holds, most frequent first, in one to four
bytes. The byte counts lie apart, four to a control byte, so a reader finds all lengths with one
table lookup and all values with a few array operations.

Layout: ``TMTOKEN1``, seven little-endian int64 (documents, tokens, distinct ids, control bytes,
data bytes, and two zeros), then document keys (int64), document lengths (int64), ids by rank
(uint32), control bytes, data bytes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.storage import file_system, read_table, stored
from tidemark.session import new_run_folder

MAGIC = b"TMTOKEN1"
END_OF_DOCUMENT = 2
# A file is closed when it holds this many tokens, which bounds a task's memory.
FILE_TOKENS = 1 << 22
# Text encoded at once, and distinct words given to the tokenizer at once.
BLOCK_BYTES = 16 << 20
WORDS_AT_ONCE = 10_000
# Every character that a tokenizer may take for white space.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Key stored for a document without one.
NO_KEY = -(1 << 63)
# Lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that :func:`pack` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(sizes) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = np.zeros(count, np.uint32)
    for byte in range(4):
        wide = np.flatnonzero(sizes > byte) if byte else slice(None)
        values[wide] |= padded[at[wide] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


def encode_file(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = pack(rank[ids])
    head = np.array([len(keys), len(ids), len(by_rank), len(control), len(data), 0, 0], "<i8")
    return b"".join([MAGIC, head.tobytes(), keys.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), by_rank.tobytes(), control, data])


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document keys, document lengths and all ids of one file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    docs, tokens, kinds, control, data, _, _ = np.frombuffer(content, "<i8", 7, 8).tolist()
    at = 64
    keys, lengths = np.frombuffer(content, "<i8", docs, at), np.frombuffer(content, "<i8", docs, at + 8 * docs)
    at += 16 * docs
    by_rank = np.frombuffer(content, "<u4", kinds, at)
    at += 4 * kinds
    return keys, lengths, by_rank[unpack(content[at : at + control], content[at + control : at + control + data], tokens)]


class PieceEncoder:
    """Encodes many texts at once, each distinct piece between spaces only once.

    Byte-level tokenizers never join characters across a single space, so texts are cut before
    each. A text where a space follows other white space is encoded whole.
    """

    _loaded: dict[str, PieceEncoder] = {}

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([END_OF_DOCUMENT], np.uint32)
        # Bytes that each id stands for: a vocabulary entry has one character per byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = self.tokenizer.get_added_tokens_decoder()
        self.bytes = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for i, token in added.items():
            self.bytes[i] = len(token.content.encode())

    @classmethod
    def load(cls, definition: str) -> PieceEncoder:
        """One encoder per worker process."""
        if definition not in cls._loaded:
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each text closed by ``END_OF_DOCUMENT``, and the number of ids per text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, f"{WHITE_SPACE} ")
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = lists.flatten().dictionary_encode()
        starts = np.cumsum(np.r_[0, pc.list_value_length(lists).to_numpy()])
        # The first piece of a text has no space before it.
        first = pc.if_else(whole, texts, words.take(pa.array(starts[:-1])).dictionary_decode())
        spaced, spaced_sizes = self._after_space(words.dictionary)
        alone, alone_sizes = self._one_by_one(first.to_pylist())
        ids, sizes = np.concatenate([spaced, alone, self.end]), np.r_[spaced_sizes, alone_sizes, 1]
        piece = words.indices.to_numpy().astype(np.int64)
        piece[starts[:-1]] = len(spaced_sizes) + np.arange(len(texts))
        piece = np.insert(piece, starts[1:], len(sizes) - 1)
        count = sizes[piece]
        upto = np.cumsum(count)
        at = np.repeat((np.cumsum(sizes) - sizes)[piece] - upto + count, count) + np.arange(count.sum())
        return ids[at], np.diff(upto[starts[1:] + np.arange(len(texts))], prepend=0)

    def _one_by_one(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _after_space(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word with a space before it, and their number per word."""
        # White space at the end of a word would join the space of the next.
        apart = pc.match_substring_regex(words, rf"(^|{WHITE_SPACE})\z").to_numpy(zero_copy_only=False)
        order = np.r_[np.flatnonzero(~apart), np.flatnonzero(apart)]
        joined = words.filter(pa.array(~apart))
        parts = []
        for i in range(0, len(joined), WORDS_AT_ONCE):
            some = joined.slice(i, WORDS_AT_ONCE)
            text = " " + " ".join(some.to_pylist())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.cumsum(pc.binary_length(some).to_numpy().astype(np.int64) + 1)
            parts.append((ids, np.diff(np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right"), prepend=0)))
        parts.append(self._one_by_one([" " + w for w in words.filter(pa.array(apart)).to_pylist()]))
        ids, sizes = (np.concatenate(x) for x in zip(*parts))
        # Back into the order of ``words``.
        back = np.argsort(order)
        begin, sizes = (np.cumsum(sizes) - sizes)[back], sizes[back]
        return ids[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def write_token_files(docs: DataFrame, folder: str, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` in key order into files under ``folder`` and return the list of files.

    The list (file, docs, tokens, start) is in the order of the keys; ``start`` is the number of
    ids in all earlier files. Null texts are empty; every document ends with ``END_OF_DOCUMENT``;
    rows without a key come first. A task that runs again writes new files, and only the files of
    the run that succeeded are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.load(definition)
        fs, path = file_system(folder)
        fs.create_dir(path)
        part, done = TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{done:04d}-{uuid.uuid4().hex}.tok"
            with fs.open_output_stream(f"{path}/{name}") as out:
                out.write(encode_file(*map(np.concatenate, (keys, lengths, ids))))
            return pa.RecordBatch.from_pylist([{"file": name, "part": part, "seq": done, "docs": sum(map(len, keys)), "tokens": held}], schema=listed)

        for whole in batches:
            step = max(1, whole.num_rows * BLOCK_BYTES // max(whole.nbytes, 1))
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                found, sizes = encoder.encode(batch.column(1))
                keys.append(pc.fill_null(batch.column(0), NO_KEY).to_numpy())
                lengths.append(sizes)
                ids.append(found)
                held += len(found)
                if held >= FILE_TOKENS:
                    yield close()
                    keys, lengths, ids, held, done = [], [], [], 0, done + 1
        if keys:
            yield close()

    listed = pa.schema([("file", pa.string()), ("part", pa.int64()), ("seq", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64())])
    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    files = stored(ordered.mapInArrow(write, "file string, part long, seq long, docs long, tokens long"), "token_file_list")
    # One row per file.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document: (key, start, n_tokens, ids), ids as little-endian unsigned 32-bit integers."""
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        for batch in batches:
            for name, first in zip(*(c.to_pylist() for c in batch.columns)):
                with fs.open_input_stream(f"{path}/{name}") as source:
                    keys, lengths, ids = decode_file(source.read())
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                for i in range(0, len(keys), 1000):
                    spans = list(zip((ends - lengths)[i : i + 1000].tolist(), ends[i : i + 1000].tolist()))
                    columns = [
                        pa.array([None if k == NO_KEY else k for k in keys[i : i + 1000].tolist()], pa.int64()),
                        pa.array([first + a for a, _ in spans], pa.int64()), pa.array([b - a for a, b in spans], pa.int64()),
                        pa.array([raw[4 * a : 4 * b] for a, b in spans], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    spread = files.select("file", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    folder = new_run_folder(spark, "llm/tokens")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, definition)
    rows = read_token_files(files, folder)
    return rows.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
