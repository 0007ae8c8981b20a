"""WARC archives: write them, give every record its own gzip member, and read records by offset.

Spark writes an archive as one gzip stream per file, which can only be read from its start. The normaliser inflates such
a stream once and compresses each record by itself. Next to the new file it writes an index with the offset and length
of each member, so that a record can be read alone.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfines.llm.storage import new_folder, stored

END = "\r\n\r\n"
READ_BYTES = 1 << 20
# Shorter payloads are stored again: a revisit record would hardly be smaller.
LEAST_REVISIT = 100
INDEX = "file string, offset long, length long, record_id string"


def _headers(lines: list[tuple[str, Column | str]]) -> Column:
    """Header lines; those with a null value are left out."""
    parts = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in lines]
    return F.concat_ws("\r\n", *parts)


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record (column ``value``) per page, without the empty lines that end it.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of equal payloads of LEAST_REVISIT bytes or more, the smallest page_id
    gets a response record. The others get revisit records, which refer to it and hold only the HTTP header.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html"))
    place = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "row")
    firsts = (
        pages.where(F.col("size") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    pages = pages.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))]), F.lit(END)
    )
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = _headers(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", name(F.col("page_id"))),
            ("WARC-Date", date),
            ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(revisit, name(F.col("first.page_id")))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", F.octet_length(body).cast("string")),
        ]
    )
    return pages.select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(END), body).alias("value"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files, each one gzip stream."""
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else os.path.abspath(uri))


def _inflated(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file with one or more members."""
    member = zlib.decompressobj(31)
    while data := stream.read(READ_BYTES):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
            else:
                break


def records_of(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the whole bytes of each WARC record of an archive, however it is compressed into members."""
    held, chunks = b"", _inflated(stream)
    end = END.encode()
    while True:
        while (at := held.find(end)) < 0:
            more = next(chunks, None)
            if more is None:
                if held.strip():
                    raise ValueError("the archive ends within a record")
                return
            held += more
        headers = parse_headers(held[:at])
        size = at + len(end) + int(headers["content-length"]) + len(end)
        parts, n = [held], len(held)
        while n < size:
            more = next(chunks, None)
            if more is None:
                raise ValueError("the archive ends within a record")
            parts.append(more)
            n += len(more)
        held = b"".join(parts)
        yield headers, held[:size]
        held = held[size:]


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in folder ``source`` into ``target`` with one gzip member per record.

    Returns the index: ``file``, ``offset``, ``length`` (of the member) and ``record_id``. Each file also has its own
    index beside it, named .idx, with these as tab-separated lines. An archive is streamed, so only one record at a time is in
    memory. A file appears under its name only when it is complete, so a task that is run again does no harm. An archive that ends within
    a record is an error.
    """

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _open(path)
                out, folder = _open(target)
                out.create_dir(folder, recursive=True)
                final = f"{folder}/{os.path.basename(name).removesuffix('.txt.gz')}.warc.gz"
                draft = f"{final}.{uuid.uuid4().hex}"
                index, offset = [], 0
                with system.open_input_stream(name, compression=None) as stream, out.open_output_stream(draft, compression=None) as sink:
                    for headers, record in records_of(stream):
                        packer = zlib.compressobj(4, wbits=31)
                        member = packer.compress(record) + packer.flush()
                        sink.write(member)
                        index.append((offset, len(member), headers.get("warc-record-id")))
                        offset += len(member)
                with out.open_output_stream(f"{draft}.idx") as sink:
                    sink.write("".join(f"{a}\t{n}\t{i}\n" for a, n, i in index).encode())
                out.move(f"{draft}.idx", f"{final}.idx")
                out.move(draft, final)
                columns = list(zip(*index)) or [[], [], []]
                uri = f"{target}/{os.path.basename(final)}"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uri] * len(index), pa.string()), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                    ["file", "offset", "length", "record_id"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    n = max(1, files.count())
    return stored(files.repartition(min(n, 100_000), "path").mapInArrow(rewritten, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read records of normalised archives by their index: ``headers`` (map, names in lower case) and ``block`` (binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows, size = [], 0
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != opened:
                    system, name = _open(file)
                    opened, source = file, system.open_input_file(name)
                source.seek(offset)
                record = zlib.decompress(source.read(length), 31)
                head, _, rest = record.partition(END.encode())
                headers = parse_headers(head)
                rows.append((list(headers.items()), rest[: int(headers["content-length"])]))
                size += len(record)
                if size >= READ_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return index.select("file", "offset", "length").mapInArrow(read, "headers map<string,string>, block binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([h for h, _ in rows], pa.map_(pa.string(), pa.string())), pa.array([b for _, b in rows], pa.binary())], ["headers", "block"]
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Store pages in normalised WARC archives and return what these hold, as ``read_records`` does.

    A null payload is empty. A page without an id has the record id <urn:page:none>; it is the response for others only if none of them has an id.
    """
    spark = pages.sparkSession
    raw, target = new_folder(spark, "archives"), new_folder(spark, "records")
    write_archives(page_records(pages), raw)
    return read_records(normalise_archives(spark, raw, target))
