"""WARC archives with an index.

Writing gives one archive per task and an index row per record: file, offset,
length, URL and digest.  Reading starts from the index: the wanted records are
sorted by place, neighbours are fetched in one byte range, and nothing else of
the archives is read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.session import checkpoint_root

INDEX = ("page_id long, file string, offset long, length long, url string, payload_digest string, "
         "record_type string")
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
# Records closer than GAP bytes are fetched together, up to RANGE bytes at once.
GAP = 1 << 16
RANGE = 1 << 23

_ID = "urn:x-page:"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record, as a gzip member of its own.  A revisit holds the HTTP
    header of its page but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind = ["WARC-Type: response"] if first is None else [
        "WARC-Type: revisit", f"WARC-Refers-To: <{_ID}{first}>",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + payload if first is None else http
    target = [] if url is None else ["WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~")]
    head = "\r\n".join(["WARC/1.1", *kind, f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
                        f"WARC-Date: {date}", *target, f"WARC-Payload-Digest: sha1:{digest}",
                        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"])
    squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, target: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC files below ``target`` and
    return their index, which is stored there too.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with
    the smallest page_id is written in full and the others revisit it.  A null
    page is an empty payload; a null URL is left out; a row without page_id is
    written in full.  ``target`` is a folder on storage that all executors
    share.  Each attempt of a task writes a file of its own, and the index
    names only the files of attempts that succeeded.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    # Grouped by size as well, the firsts get a shuffle of their own for the join;
    # adaptive execution can then split a payload that very many pages share.
    firsts = (rows.filter(F.octet_length("payload") >= least_bytes)
              .groupBy("digest", F.octet_length("payload").alias("size"))
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n", "size"))
    rows = rows.join(firsts, "digest", "left").withColumn(
        "first", F.when(F.col("first") < F.col("page_id"), F.col("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, content, digest, first in zip(
                        *(batch.column(c) for c in ("page_id", "url", "payload", "digest", "first"))):
                    digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    record = _record(page_id.as_py(), url.as_py(), content.as_py(), digest, first.as_py(), date)
                    out.write(record)
                    index.append((page_id.as_py(), name, offset, len(record), url.as_py(), digest,
                                  "revisit" if first.as_py() is not None else "response"))
                    offset += len(record)
                names = ["page_id", "file", "offset", "length", "url", "payload_digest", "record_type"]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in index], kind) for i, kind in enumerate(types)], names)

    rows.mapInArrow(run, INDEX).write.parquet(f"{target}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{target}/index")


def _parse(member: bytes) -> tuple:
    """The RECORDS columns of one record; a full payload is digested anew."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(rest[:size]).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    page, refers = (fields.get(name, "").strip("<>").removeprefix(_ID) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(page) if page else None, fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            int(refers) if refers else None)


def read_records(index: DataFrame, target: str) -> DataFrame:
    """Read the records of ``index`` (all rows of an index, or a selection)
    from the archives below ``target``."""

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        name, places = None, []
        for batch in batches:
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if places and (file != name or offset > sum(places[-1]) + GAP or offset - places[0][0] > RANGE):
                    yield name, places
                    places = []
                name = file
                places.append((offset, length))
        if places:
            yield name, places

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(target)
        for name, places in ranges(batches):
            begin = places[0][0]
            with store.open_input_file(f"{folder}/{name}") as file:
                data = file.read_at(sum(places[-1]) - begin, begin)
            found = [_parse(data[offset - begin:offset - begin + length]) for offset, length in places]
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)],
                ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # The index is small, the archives aren't: a fixed number keeps one task from reading them all.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset")
            .mapInArrow(run, RECORDS))


def page_archives(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive ``pages`` and read every record back.  ``target`` defaults to a
    new folder below the session's shared checkpoint folder."""
    target = target or f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_records(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
