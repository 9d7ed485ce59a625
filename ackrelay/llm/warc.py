"""WARC archives of web pages: a deterministic sharded writer and a reader.

Records are sorted by page id and dealt to shards of neighbouring ids and about equal size. A
shard's task streams its records into gzip files and starts the next file at a compressed size. Each
file is written under a temporary name and then renamed, and it counts only once the
manifest names it, so a task that is lost or runs twice leaves nothing half done: its
successor writes the same bytes under the same names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ackrelay.llm.tables import read_table
from ackrelay.session import scratch_path

#: Payload bytes that a shard holds on average. It has no fewer than one page in ``CUT_PAGES``.
SHARD_BYTES = 32_000_000
#: Pages by whose ids and sizes the shards are cut: those with the lowest hashes, so always the same.
CUT_PAGES = 100_000
#: Compressed size at which a file is closed and the shard's next one begins.
FILE_BYTES = 8_000_000
#: Payloads from this size on are stored once; equal ones become revisit records.
REVISIT_BYTES = 1000
#: Rows that the reader passes on at once, and the payload bytes after which it does so earlier.
READ_ROWS, READ_BYTES = 5_000, 8_000_000
#: Most tasks that read archives; with more files, a task reads several.
READ_TASKS = 10_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
NO_ID = "none"
MANIFEST = "shard long, file string, records long, bytes long"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))


def _sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record with its headers and digests; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Payload-Digest": _sha1_label(payload),
        "WARC-Block-Digest": _sha1_label(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _page_id(label: str | None) -> int | None:
    """The id in a record's label; pages without one have a label too."""
    name = None if label is None else label[1 + len(RECORD_ID):-1]
    return None if name in (None, NO_ID) else int(name)


def _shards(pages: DataFrame, shard_bytes: int, cut_pages: int) -> list[float]:
    """The ids at which shards of about equal payload begin, with open ends and at least one cut between."""
    sizes = pages.select("id", F.octet_length("html").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sample = sorted(map(tuple, sizes.where("id is not null").orderBy(F.xxhash64("id"), "id", "size").limit(cut_pages).collect()))
    share = max(1, sum(size for _, size in sample)) / max(1, -(-total // shard_bytes))
    cuts, held = [], 0
    for page, size in sample:
        if held >= share * (len(cuts) + 1):
            cuts.append(float(page))
        held += size
    return [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]


class _ShardWriter:
    """Writes one shard's files and lists those that are complete."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.fs, self.folder = _file_system(folder)
        self.shard, self.file_bytes, self.out, self.done = shard, file_bytes, None, []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:08d}-{len(self.done):04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.size += len(packed)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.shard, self.name, self.records, self.size))
            self.out = None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES, cut_pages: int = CUT_PAGES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into ``folder``, which all executors share; return the manifest.

    Of equal payloads of at least ``revisit_bytes`` the one with the largest id is a
    response, and the others refer to it. A null page counts as empty. Rows that repeat
    an id each get a record, and rows without an id each a response, in the last shard. Control characters and blanks in
    a url are percent-encoded, as a header needs. The manifest names every complete file:
    ``shard, file, records, bytes``. The same pages always give the same files.
    """
    from pyarrow import fs

    system, path = _file_system(folder)
    if system.get_file_info(path).type == fs.FileType.NotFound:
        system.create_dir(path, recursive=True)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    cut = Bucketizer(splits=_shards(rows, shard_bytes, cut_pages), inputCol="at", outputCol="shard", handleInvalid="keep")

    # A payload's copies are few bytes each here: the pages themselves are shuffled once, below.
    digests = rows.where("id is not null").where(F.octet_length("html") >= revisit_bytes).select("id", F.sha2("html", 256).alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = digests.join(kept.drop("n"), "digest").where("id <> refers_to")
    events = (links.select("id", F.lit(0).alias("kind"), "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
              .unionByName(rows.select("id", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("refers_to"), "url", "html"))
              .withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(float("nan")))))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, link = None, (None, None)
        for batch in batches:
            done = []
            for shard, page, kind, refers, url, html in zip(*(batch[c] for c in ("shard", "id", "kind", "refers_to", "url", "html"))):
                if kind == 0:
                    link = (page, refers)
                    continue
                if writer is None or writer.shard != shard:
                    if writer:
                        writer.close()
                        done += writer.done
                    writer = _ShardWriter(folder, int(shard), file_bytes)
                payload = html.encode()
                target = link[1] if link[0] == page and len(payload) >= revisit_bytes else None
                writer.write(warc_record(page, url, payload, target, date))
            yield pd.DataFrame(done, columns=["shard", "file", "records", "bytes"])
        if writer:
            writer.close()
            yield pd.DataFrame(writer.done, columns=["shard", "file", "records", "bytes"])

    manifest = f"{folder}/manifest"
    # As text, ids do not lose digits where a column has nulls too.
    (cut.transform(events).drop("at").withColumn("shard", F.col("shard").cast("long"))
     .repartitionByRange("shard").sortWithinPartitions("shard", "id", "kind", "url", "html")
     .withColumns({"id": F.coalesce(F.col("id").cast("string"), F.lit(NO_ID)), "refers_to": F.col("refers_to").cast("string")})
     .mapInPandas(write, MANIFEST).write.parquet(manifest))
    return pages.sparkSession.read.schema(MANIFEST).parquet(manifest)


def _records(stream) -> Iterator[tuple]:
    """The rows of one archive. Raises ``ValueError`` where a payload differs from its digest."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not at the start of a record")
        headers = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(stream.readline, b"\r\n"))
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        response = headers["WARC-Type"] == "response"
        if response and (_sha1_label(payload) != headers["WARC-Payload-Digest"] or len(payload) != size):
            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
        yield (_page_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
               _page_id(headers.get("WARC-Refers-To")), size,
               base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(), payload if response else None)


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the files that the manifest names: ``page_id, url, record_type, refers_to,
    payload_bytes, payload_digest`` and, with ``with_payload``, ``payload``, which a revisit lacks."""
    fields = list(RECORDS)[:None if with_payload else -1]

    def framed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(fields)], schema=pa.schema(fields))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, \
                        io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
                    for row in _records(stream):
                        rows.append(row)
                        size += row[4]
                        if len(rows) >= READ_ROWS or size >= READ_BYTES:
                            yield framed(rows)
                            rows, size = [], 0
                yield framed(rows)

    # A number of its own keeps Spark from merging the short list of files into one task.
    files = manifest.select("file")
    return files.repartition(max(1, min(files.count(), READ_TASKS)), "file").mapInArrow(read, from_arrow_schema(pa.schema(fields)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page and report what the archives hold: sizes, digests and repeated payloads."""
    folder = scratch_path(spark, "warc")
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
