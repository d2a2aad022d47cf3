"""Web archives (WARC) with a two-level capture index.

Tasks write gzip-compressed records, each readable on its own, and list where
they lie. The list is sorted by host-reversed URL into compressed blocks; each
index file ends with a sparse directory of its blocks. A lookup finds the file,
then the block, by binary search, and reads only that block and the records'
own byte ranges. Files go through pyarrow's file systems, so the folder may be
anywhere that pyarrow can write and every executor can reach."""

from __future__ import annotations

import gzip
import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.tables import saved
from starload.session import new_work_folder

BLOCK_ENTRIES = 1000
MIN_REVISIT_BYTES = 100
FOOTER_BYTES = 8
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

ENTRY_SCHEMA = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that captures of a site sort together:
    ``https://a.example.com/x?y`` becomes ``com,example,a)/x?y``. NULL becomes empty."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else url or ""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response with its payload, or a revisit without."""
    revisit = refers_to is not None
    block = HTTP_HEADER + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page_number(header: str | None) -> int | None:
    digits = (header or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns the entries of their records.

    Of equal payloads of MIN_REVISIT_BYTES or more, the record with the smallest
    page_id is the response and the others revisit it (NULL ids come last; rows that repeat the smallest
    id are responses too). NULL html is an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = saved(hashed.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = hashed.join(repeated, "digest", "left").select(
        "page_id", "url", "digest", revisit.alias("refers_to"), F.when(revisit.isNull(), F.col("payload")).alias("payload"))

    def write(batches: Iterator) -> Iterator:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, start, out = f"{path}/pages-{uuid.uuid4().hex}.warc.gz", 0, None  # a task that runs again writes anew
        for batch in batches:
            entries = []
            for row in batch.to_pylist():
                data = record(row["page_id"], row["url"], row["payload"] or b"", row["digest"], row["refers_to"])
                out = out or system.open_output_stream(name, compression=None)
                out.write(data)
                entries.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": name, "start": start, "length": len(data)})
                start += len(data)
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
        if out:
            out.close()

    return saved(records.mapInArrow(write, "key string, page_id long, file string, start long, length long"), "archive-entries")


def write_index(entries: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted index; returns the first key and name of each index file, in order."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, directory, held, out = f"{path}/captures-{uuid.uuid4().hex}.idx", [], [], None

        def flush(rows: list) -> None:
            data = gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6, mtime=0)
            directory.append((rows[0][0], out.tell(), len(data)))
            out.write(data)

        for frame in frames:
            out = out or system.open_output_stream(name, compression=None)
            held += frame.astype(object).where(frame.notna(), None).values.tolist()
            while len(held) >= BLOCK_ENTRIES:
                flush(held[:BLOCK_ENTRIES])
                held = held[BLOCK_ENTRIES:]
        if held:
            flush(held)
        if out:
            data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(data + len(data).to_bytes(FOOTER_BYTES, "big"))
            out.close()
        if directory:
            yield pd.DataFrame({"first_key": [directory[0][0]], "file": [name]})

    ordered = entries.select("key", F.col("page_id").cast("string").alias("page_id"), "file", "start", "length")
    files = (ordered.repartitionByRange("key", "page_id", "file", "start").sortWithinPartitions("key", "page_id", "file", "start")
             .mapInPandas(write, "first_key string, file string"))
    return sorted(map(tuple, saved(files, "index-files").collect()))


class CaptureIndex:
    """Reads the index files; keeps the directory of the last file and the last block."""

    def __init__(self, folder: str, files: list[tuple[str, str]]) -> None:
        self.system, _ = open_folder(folder)
        self.files = files
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=2)(self._block)

    def _directory(self, file: str) -> list:
        with self.system.open_input_file(file) as source:
            end = source.size() - FOOTER_BYTES
            length = int.from_bytes(source.read_at(FOOTER_BYTES, end), "big")
            return json.loads(gzip.decompress(source.read_at(length, end - length)))

    def _block(self, file: str, start: int, length: int) -> list:
        with self.system.open_input_file(file) as source:
            return [json.loads(line) for line in gzip.decompress(source.read_at(length, start)).split(b"\n")]

    def captures(self, key: str) -> Iterator[list]:
        """Every entry of ``key``. The search starts before the first file and block
        that begin with the key, since the one in front may end with it."""
        number = max(0, first_at_least(self.files, key) - 1)
        while number < len(self.files) and self.files[number][0] <= key:
            file = self.files[number][1]
            blocks = self.directory(file)
            at = max(0, first_at_least(blocks, key) - 1)
            while at < len(blocks) and blocks[at][0] <= key:
                yield from (entry for entry in self.block(file, *blocks[at][1:]) if entry[0] == key)
                at += 1
            number += 1


def first_at_least(rows: list, key: str) -> int:
    """The number of the first row (sorted by its first value) not before ``key``."""
    low, high = 0, len(rows)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if rows[middle][0] < key else (low, middle)
    return low


def look_up(urls: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """(file, start, length) of every capture of the distinct URLs in column ``url``."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(folder, files)
        for frame in frames:
            rows = []
            for key in frame["key"]:
                for entry in index.captures(key):
                    rows.append(entry[2:])
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["file", "start", "length"])
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["file", "start", "length"])

    keys = urls.select(F.pandas_udf(lambda urls: urls.map(url_key), "string")("url").alias("key")).distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(find, "file string, start long, length long")


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """page_id, record_type, digest, refers_to, and payload (NULL for revisits) of the records at ``places``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(folder)
        opened, source = None, None
        for frame in frames:
            for part in (frame[i:i + 500] for i in range(0, len(frame), 500)):
                rows = []
                for file, start, length in part.itertuples(index=False):
                    if file != opened:
                        opened, source = file, system.open_input_file(file)
                    headers, payload = parse_record(source.read_at(length, start))
                    kind = headers["WARC-Type"]
                    rows.append((_page_number(headers["WARC-Record-ID"]), kind, payload if kind == "response" else None,
                                 _page_number(headers.get("WARC-Refers-To"))))
                table = pd.DataFrame(rows, columns=["page_id", "record_type", "payload", "refers_to"])
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    # A fixed number of tasks: the places are few bytes, but each stands for a record to read.
    tasks = 4 * places.sparkSession.sparkContext.defaultParallelism
    return places.repartitionByRange(tasks, "file", "start").sortWithinPartitions("file", "start").mapInPandas(
        read, "page_id long, record_type string, payload binary, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, then look each up by its URL and read it back.

    The payload of a revisit is that of the response it refers to."""
    pages = tables.read(spark, folder, "pages")
    archive = new_work_folder(spark, "archive")
    files = write_index(write_archive(pages, archive), archive)
    records = saved(read_records(look_up(pages, archive, files), archive).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", "refers_to"), "records")
    responses = records.where("record_type = 'response'")
    firsts = (responses.join(records.select(F.col("refers_to").alias("page_id")).where("page_id IS NOT NULL").distinct(), "page_id", "left_semi")
              .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
              .distinct())
    revisits = records.where("record_type = 'revisit'").join(firsts, "refers_to", "left").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    return responses.union(revisits)
