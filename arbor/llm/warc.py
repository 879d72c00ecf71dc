"""Write pages as WARC archives in deterministic shards, and read them back.

Records are put in global order by id and cut into files by compressed size: the
sizes of all records before one decide its file, so the same pages give the same
files, byte for byte, whatever the cluster.  Headers and digests are made anew from
the payload.  Tasks write under temporary names; files get their final names, and
then a manifest, once all are complete.  Readers take only files in the manifest, so
a lost executor or a stopped job never leaves half an archive.

Pages with equal payloads are stored once: the one with the largest id is the
response, the others are revisits that refer to it.

Defined cases: a null payload is empty; a missing url is written as the record's own
name; ids must be unique; an empty table gives an archive without files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.llm.storage import read_table, shared_folder, stored

# A file is closed once it holds this many compressed bytes.
FILE_BYTES = 32 << 20
MANIFEST = "manifest.json"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(name: int, url: str | None, payload: bytes, refers_to: int | None, date: str = _DATE) -> bytes:
    """One page as a compressed WARC record; a revisit carries no payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else f"urn:page:{name}",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _file_starts(sizes: DataFrame, file_bytes: int) -> list[int]:
    """First id of every file; one number per file reaches the driver."""
    ordered = stored(sizes.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "record-sizes")
    totals = ordered.groupBy("part").agg(F.sum("size").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = F.sum("size").over(Window.partitionBy("part").orderBy("id")) - F.col("size") + F.col("before")
    files = (ordered.join(totals.select("part", before.alias("before")), "part")
                    .withColumn("file", F.floor(running / file_bytes)).groupBy("file").agg(F.min("id").alias("first")))
    return sorted(r["first"] for r in files.collect())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` to a new archive in ``folder``.

    Payloads of fewer than ``min_bytes`` are always stored in full.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("payload"))
    keyed = pages.select("id", F.when(F.octet_length("payload") >= min_bytes, F.sha1(F.encode("payload", "utf-8"))).alias("digest"))
    latest = keyed.where("digest is not null").groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    revisits = keyed.join(latest, "digest").where("id < latest").select("id", F.col("latest").alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [record(*(v.as_py() for v in row[:2]), row[2].as_py().encode(), row[3].as_py()) for row in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary()), pa.array(map(len, data), pa.int64())],
                                             names=["id", "record", "size"])

    records = stored(pages.join(revisits, "id", "left").mapInArrow(build, "id bigint, record binary, size bigint"), "records")
    starts = np.array(_file_starts(records.select("id", "size"), file_bytes))
    files, root = _open(folder)
    attempts = f"{root}/_incomplete-{uuid.uuid4().hex}"
    files.create_dir(attempts, recursive=True)

    @F.pandas_udf("bigint")
    def file_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, "right") - 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, out, number, held = _open(folder)[0], None, None, 0
        done = []
        for batch in batches:
            for number_now, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number_now != number:
                    if out:
                        out.close()
                        done.append((number, path, held))
                    number, held = number_now, 0
                    path = f"{attempts}/{number}-{uuid.uuid4().hex}"
                    out = target.open_output_stream(path, compression=None)
                out.write(data.as_buffer())
                held += 1
        if out:
            out.close()
            done.append((number, path, held))
        yield pa.RecordBatch.from_pylist([{"file": f, "path": p, "records": n} for f, p, n in done], pa.schema(
            [("file", pa.int64()), ("path", pa.string()), ("records", pa.int64())]))

    written = (records.select(file_of("id").alias("file"), "id", "record").repartition("file")
                      .sortWithinPartitions("file", "id").select("file", "record")
                      .mapInArrow(write, "file bigint, path string, records bigint").collect())
    manifest = []
    for row in sorted(written):
        name = f"pages-{row['file']:06d}.warc.gz"
        files.move(row["path"], f"{root}/{name}")
        manifest.append({"file": name, "records": row["records"]})
    with files.open_output_stream(f"{root}/{MANIFEST}.new") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    files.move(f"{root}/{MANIFEST}.new", f"{root}/{MANIFEST}")
    files.delete_dir(attempts)


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, one at a time."""
    while stream.readline():
        headers = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            headers[key] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, checked against their digests.

    Returns id, url, record_type, refers_to, payload_bytes, payload_digest and
    payload (null for revisits).
    """
    schema = ("id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")
    files, root = _open(folder)
    with files.open_input_stream(f"{root}/{MANIFEST}") as held:
        names = [f["file"] for f in json.loads(held.read())]
    if not names:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = _open(folder)[0]
        kinds = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with source.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for headers, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if f"sha1:{_digest(block)}" != headers["WARC-Block-Digest"] or not revisit and _digest(payload) != digest:
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} does not match its digest")
                        number = [int(headers[k][10:-1]) if k in headers else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((number[0], headers["WARC-Target-URI"], headers["WARC-Type"], number[1], length, digest,
                                     None if revisit else payload))
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

    listed = spark.createDataFrame([(n,) for n in names], "name string").repartition(len(names), "name")
    return listed.mapInArrow(read, schema)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archive."""
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
