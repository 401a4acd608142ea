"""WARC archives as a Spark data source (``spark.read.format("warc")``).

Reading plans one partition per group of files. Filters on ``record_type`` and the other header
columns are checked as soon as a record's headers are parsed; the rest of a record that fails, or
of every record under the option ``payload = false``, is skipped unread. Writing gives each record
a gzip member of its own, as web archives do, and shows files only once all tasks have succeeded.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tidemark.llm.storage import file_system, read_table
from tidemark.session import new_run_folder

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
ARROW_SCHEMA = pa.schema([
    *((n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
    ("payload_length", pa.int64()), ("payload", pa.binary()),
])
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Files(InputPartition):
    paths: list[str]


def read_headers(source: io.BufferedIOBase) -> dict[str, str] | None:
    """The next block of ``name: value`` lines with lower-case names; None at the end of the file."""
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    if not line:
        return None
    headers = {}
    while (line := source.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.tests = path, with_payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the filters that a record's headers can answer; Spark keeps the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.tests.append(f)
            else:
                yield f

    def wanted(self, headers: dict[str, str]) -> bool:
        for f in self.tests:
            value = headers.get(HEADERS[f.attribute[0]])
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> list[Files]:
        fs, path = file_system(self.path)
        one = fs.get_file_info(path)
        found = [one] if one.is_file else fs.get_file_info(pafs.FileSelector(path, recursive=True))
        groups, size = [Files([])], 0
        for f in sorted((f for f in found if re.search(r"(^|/)[^._/][^/]*\.warc(\.gz)?$", f.path)), key=lambda f: f.path):
            if groups[-1].paths and size + f.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fs, _ = file_system(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as raw:
                source = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                while (headers := read_headers(source)) is not None:
                    end = source.tell() + int(headers.get("content-length", 0))
                    if self.wanted(headers):
                        rows.append(self.record(source, headers, end))
                        held += len(rows[-1]["payload"] or b"") + 500
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                            rows, held = [], 0
                    source.seek(end)
        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)

    def record(self, source: io.BufferedIOBase, headers: dict[str, str], end: int) -> dict:
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        length = end - source.tell()
        if headers.get("content-type", "").startswith("application/http"):
            http = read_headers(source) or {}
            length = int(http.get("content-length", end - source.tell()))
        stored_here = self.with_payload and headers.get("warc-type") != "revisit"
        return row | {"payload_length": length, "payload": source.read(end - source.tell()) if stored_here else None}


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, rows: Iterator[Row]) -> Written:
        fs, folder = file_system(self.path)
        fs.create_dir(folder)
        hidden = f"{folder}/.{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(hidden, compression=None) as out:
            for row in rows:
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(member.compress(self.record(row)) + member.flush())
        return Written(hidden)

    def record(self, row: Row) -> bytes:
        revisit = row["record_type"] == "revisit"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
        block = http + (b"" if revisit else bytes(row["payload"] or b""))
        uri = row["target_uri"]
        headers = {
            "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": self.date,
            "WARC-Target-URI": uri and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri), "WARC-Payload-Digest": row["payload_digest"],
            "WARC-Refers-To": row["refers_to"], "WARC-Profile": IDENTICAL if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
        }
        lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
        return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = file_system(self.path)
        for i, message in enumerate(m for m in messages if m):
            fs.move(message.path, f"{folder}/part-{i:06d}-{uuid.uuid4().hex}.warc.gz")

    def abort(self, messages: list[Written | None]) -> None:
        """Unfinished files keep their hidden names, which readers pass over."""


class WarcDataSource(DataSource):
    """Options: ``path``; ``payload`` (false: headers only); ``date`` for written records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


# Payloads shorter than this are always stored.
SHORTEST_REVISITED = 100


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html), each repeated payload stored once.

    Of equal payloads the page with the smallest id is a ``response`` and the others ``revisit``
    it; payloads under ``SHORTEST_REVISITED`` bytes are all stored. A null html is an empty
    payload. Pages that repeat an id are told apart by their place in the table.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.monotonically_increasing_id().alias("place"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= SHORTEST_REVISITED)
    first = large.groupBy("digest").agg(F.min(F.struct("page_id", "place")).alias("first"), F.count("*").alias("copies")).where("copies > 1")

    def record_id(page: Column, place: Column) -> Column:
        return F.format_string("<urn:page:%s:%d>", page.cast("string"), place)

    own, stored_as = record_id(F.col("page_id"), F.col("place")), record_id(F.col("first.page_id"), F.col("first.place"))
    joined = rows.join(first, "digest", "left").withColumn("again", F.coalesce(stored_as != own, F.lit(False)) & F.col("first").isNotNull())
    return joined.select(
        own.alias("record_id"), F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.when(F.col("again"), stored_as).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"), F.when(~F.col("again"), F.col("payload")).alias("payload"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and report every record as the archives hold it."""
    register(spark)
    folder = new_run_folder(spark, "llm/warc")
    page_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    here = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(here, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(here, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
