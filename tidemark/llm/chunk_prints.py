"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion moves only the
cuts around it and later chunks come out the same. Cuts are normalised: up to the usual chunk
size they need a rarer hash value than beyond it. A fingerprint is the set of chunk digests with
their lengths; the length shared by two sets says how much of one text the other contains.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST, USUAL, LONGEST = 32, 96, 255
# A cut falls where the hash is below these: one byte in 128 before the usual size, one in 16 after.
RARE, COMMON = (1 << 32) // 128, (1 << 32) // 16
# One pseudo-random number per byte value.
GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest(), "little") for b in range(256)], np.uint32)
DIGEST_CHARS = 10
ENTRY_CHARS = DIGEST_CHARS + 2


def gear_hashes(data: bytes) -> np.ndarray:
    """Gear hash at every byte: the sum over the last 32 bytes of their numbers, shifted by age."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16):
        older = hashes[:-span] << np.uint32(span)
        hashes = hashes.copy()
        hashes[span:] += older
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    hashes = gear_hashes(data)
    common = np.flatnonzero(hashes < COMMON)
    rare = (common[hashes[common] < RARE] + 1).tolist()
    common = (common + 1).tolist()
    ends, start = [], 0
    while len(data) - start > SHORTEST:
        i = bisect_left(rare, start + SHORTEST)
        end = rare[i] if i < len(rare) else len(data)
        if end >= start + USUAL:
            i = bisect_left(common, start + USUAL)
            end = min(common[i] if i < len(common) else len(data), start + LONGEST, len(data))
        ends.append(end)
        start = end
    if start < len(data):
        ends.append(len(data))
    return ends


def chunk_print(text: str | None) -> str:
    """Sorted distinct chunks of a text, each ten hex digits of digest and two of length."""
    data, start, entries = (text or "").encode(), 0, set()
    for end in chunk_ends(data):
        entries.add(f"{xxhash.xxh64_hexdigest(data[start:end])[:DIGEST_CHARS]}{end - start:02x}")
        start = end
    return "".join(sorted(entries))


def containment(a: str, b: str) -> float:
    """Length of the chunks in both fingerprints over that of the shorter one (0 to 1).

    Two empty texts are alike (1); an empty text is unlike any other (0).
    """
    if a == b:
        return 1.0
    one, two = ({p[i : i + ENTRY_CHARS] for i in range(0, len(p), ENTRY_CHARS)} for p in (a, b))
    weigh = lambda entries: sum(int(e[DIGEST_CHARS:], 16) for e in entries)
    return weigh(one & two) / (min(weigh(one), weigh(two)) or 1)


def text_fingerprint(text: str | Column) -> Column:
    """Fingerprint of each text; null counts as empty."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((chunk_print(t.as_py()) for t in texts), pa.string())

    return prints(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How far one fingerprint's text contains the other's, from 0 to 1."""

    @F.arrow_udf("double")
    def alike(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array((containment(x.as_py() or "", y.as_py() or "") for x, y in zip(one, two)), pa.float64())

    return alike(a, b)
