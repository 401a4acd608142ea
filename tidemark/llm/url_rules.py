"""URL rules looked up in a sorted digest array.

The rules' 64-bit xxhash keys are stored as one sorted array beside the full rule strings. Spark
hands the files to every executor, which maps them into memory, so all workers on a machine share
one copy. A URL is judged by hashing the host suffixes and path beginnings that a rule could
consist of, searching all of them at once, and comparing the stored string wherever a digest is
found, so that a collision never decides.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import free_names
from tidemark.llm.storage import file_system, read_table
from tidemark.session import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str = "url") -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.locate("://", F.col(url))
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


class RuleTable:
    """Memory-mapped rules: sorted digests, verdicts and the full strings."""

    def __init__(self, folder: str, name: str):
        def load(part: str) -> np.ndarray:
            return np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r")

        self.digests, self.ends, self.text = load("digests"), load("ends"), load("text")
        self.allowed, self.lengths, self.hosts = load("allowed"), load("lengths"), load("hosts")

    @staticmethod
    def write(folder: str, rules: dict[str, bool]) -> str:
        """Write ``rules`` (host and path beginning to allowed or not) and return the table's name."""
        name = f"rules-{uuid.uuid4().hex}"
        texts = [r.encode() for r in rules]
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        order = np.argsort(digests, kind="stable")
        texts = [texts[i] for i in order]
        parts = {
            "digests": digests[order],
            "ends": np.cumsum([0, *map(len, texts)]),
            "text": np.frombuffer(b"".join(texts), np.uint8),
            "allowed": np.array(list(rules.values()), bool)[order],
            # Lengths of the rules' paths and hosts, the only ones worth probing.
            "lengths": np.array(sorted({len(r[r.index("/") :]) for r in rules}), np.int64),
            "hosts": np.array(sorted({r.index("/") for r in rules}), np.int64),
        }
        fs, path = file_system(folder)
        fs.create_dir(path)
        for part, values in parts.items():
            with fs.open_output_stream(f"{path}/{name}-{part}.npy") as out:
                np.save(out, values)
        return name

    def match(self, hosts: list[str], paths: list[str]) -> list[tuple[str, bool] | None]:
        """Per URL the longest rule that fits it, with its verdict."""
        probes, owner = [], []
        sizes = self.hosts.tolist()
        for i, (host, path) in enumerate(zip(hosts, paths)):
            # The host itself and whatever follows one of its dots.
            cuts = [len(host) - n for n in sizes if n <= len(host)]
            suffixes = [host[at:] for at in cuts if at == 0 or host[at - 1] == "."]
            for n in self.lengths.tolist():
                if n <= len(path):
                    probes += [(s + path[:n]).encode() for s in suffixes]
                    owner += [i] * len(suffixes)
        keys = np.fromiter((xxhash.xxh64_intdigest(p) for p in probes), np.uint64, len(probes))
        low = np.searchsorted(self.digests, keys, side="left")
        high = np.searchsorted(self.digests, keys, side="right")
        best: list[tuple[str, bool] | None] = [None] * len(hosts)
        for p in np.flatnonzero(high > low).tolist():
            rule = probes[p].decode()
            for at in range(low[p], high[p]):
                if self.text[self.ends[at] : self.ends[at + 1]].tobytes() == probes[p]:
                    known = best[owner[p]]
                    if known is None or len(rule) > len(known[0]):
                        best[owner[p]] = (rule, bool(self.allowed[at]))
        return best


def judge_urls(pages: DataFrame, rules: dict[str, bool], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A rule is a host and the beginning of a path, such as ``example.org/en/``; it fits that host
    and all its subdomains, and the longest one that fits decides. Without one, ``rule`` is null
    and the verdict is ``default``. A null URL, or one without ``://``, has an empty host and
    path. Input columns of those four names are replaced; every row is kept.
    """
    spark = pages.sparkSession
    folder = new_run_folder(spark, "llm/url_rules")
    name = RuleTable.write(folder, rules)
    for part in ("digests", "ends", "text", "allowed", "lengths", "hosts"):
        spark.sparkContext.addFile(f"{folder}/{name}-{part}.npy")
    found = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        table = RuleTable(SparkFiles.getRootDirectory(), name)
        matched = table.match(hosts.to_pylist(), paths.to_pylist())
        verdicts = [(None, default) if m is None else (m[0], "allow" if m[1] else "block") for m in matched]
        return pa.array([{"rule": r, "verdict": v} for r, v in verdicts], found)

    host, path, match = free_names(pages, "_host", "_path", "_found")
    marked = pages.withColumns({host: url_host(url), path: url_path(url)}).withColumn(match, judged(host, path))
    new = {"host": F.col(host), "path": F.col(path), "rule": F.col(match)["rule"], "verdict": F.col(match)["verdict"]}
    return marked.withColumns(new).drop(host, path, match)


# Host and path beginning: allowed or blocked.
PAGE_RULES = {
    "org/": True,
    "example.org/es/": False,
    "example.org/en/1": False,
    "com/fr/": True,
    "com/de/": False,
}


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, with the rule that decided it."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
