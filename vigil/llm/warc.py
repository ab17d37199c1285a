"""Web pages in WARC archives compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the compression dictionary.
Spark's text writer stores the archives, one a line and one a file. Its line separator is
an *empty skippable frame*, which every decoder passes over, so the files are plain
concatenated Zstandard on any file system Spark can write to, and a lost task is redone cleanly.

A page whose payload another page already has becomes a ``revisit`` record, which
keeps the HTTP headers and names the record that holds the payload.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame: magic number 0x184D2A50, length 0.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
ZSTANDARD_MAGIC = b"\x28\xb5\x2f\xfd"
#: An archive is written and read by one task, which holds it in memory.
ARCHIVE_BYTES = 128 << 20
#: Pages with one payload are looked up in this many tasks at least.
LOOKUP_PARTS = 16
#: A dictionary is trained on this much of a task's first records.
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10

RECORD_FIELDS = "id long, url string, record_type string, refers_to long, digest string, n_bytes long, payload binary"


def with_revisits(pages: DataFrame, min_bytes: int, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``id, url, payload, digest, refers_to``: which pages repeat the payload of one with a smaller id.

    Payloads under ``min_bytes`` are never revisits. A null page is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    keyed = (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
             .withColumn("digest", F.sha2("payload", 256)))
    shared = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    spread = shared.select("*", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))).alias("part"))
    return (keyed.withColumn("part", F.pmod(F.hash("id"), F.lit(LOOKUP_PARTS))).join(spread, ["digest", "part"], "left")
            .withColumn("refers_to", F.when(F.col("id") != F.col("first_id"), F.col("first_id"))).drop("first_id", "part"))


def write_archives(pages: DataFrame, path: str, captured_at: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``id, url, payload, digest, refers_to`` as archives in the new folder ``path``.

    No archive is larger than ``archive_bytes``, but for one that holds a single larger record.
    """

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, captured_at) for batch in batches for start in range(0, batch.num_rows, 200)
                   for row in batch.slice(start, 200).to_pylist())
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        compressor, dictionary = _trained(sample)
        frames, size = [dictionary], len(dictionary) + len(SEPARATOR)
        for record in chain(sample, records):
            frame = compressor.compress(record)
            if len(frames) > 1 and size + len(frame) > archive_bytes:
                yield _column(frames)
                frames, size = [dictionary], len(dictionary) + len(SEPARATOR)
            frames.append(frame)
            size += len(frame)
        yield _column(frames)

    # One row is one archive, and one file.
    (pages.select("id", "url", "payload", "digest", "refers_to").mapInArrow(archives, "archive binary")
     .select(F.col("archive").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: its page id, type, reference, digest, size and payload.

    ``n_bytes`` is the size of the full payload, for revisits too; their ``payload`` is null.
    A frame, length or digest that does not fit raises an error that names the file. Each archive
    is read whole by one task, and Spark reads no file of more than 2 GiB in this way. A dictionary
    may itself be compressed, and frames need not state their size.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows: list[tuple] = []
                for row in _parsed(memoryview(content.as_buffer()), name.as_py()):
                    rows.append(row if with_payload else (*row[:-1], None))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, RECORD_FIELDS)


def _column(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])


def _trained(records: list[bytes]) -> tuple[zstandard.ZstdCompressor, bytes]:
    """A compressor and the frame that must lead its archives: the dictionary, or nothing if the records allow none."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:16384] for r in records])
    except zstandard.ZstdError:  # too few or too small records to learn from
        return zstandard.ZstdCompressor(), b""
    data = dictionary.as_bytes()
    return (zstandard.ZstdCompressor(dict_data=dictionary),
            struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)


def _record(row: dict, captured_at: str) -> bytes:
    revisit = row["refers_to"] is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + row["payload"]
    named = lambda page: f"<urn:page:{'' if page is None else page}>"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": named(row["id"]),
              "WARC-Date": captured_at, "WARC-Target-URI": quote(row["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
              "WARC-Payload-Digest": f"sha256:{row['digest']}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        fields["WARC-Refers-To"] = named(row["refers_to"])
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, found from its block headers without decoding it."""
    head = bytes(data[start:start + 18])
    at = start + zstandard.frame_header_size(head)
    last = 0
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind = block & 1, block >> 1 & 3
        at += 3 + (1 if kind == 1 else block >> 3)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def _parsed(data: memoryview, path: str) -> Iterator[tuple]:
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = struct.unpack("<II", data[at:at + 8])
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC and at == 0:
                learnt = bytes(data[8:8 + size])
                if learnt.startswith(ZSTANDARD_MAGIC):
                    learnt = decoder.decompressobj().decompress(learnt)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learnt))
            at += 8 + size
            continue
        end = _frame_end(data, at)
        if end > len(data):
            raise ValueError(f"{path}: the frame at byte {at} is cut off")
        yield _fields(decoder.decompressobj().decompress(data[at:end]), f"{path}, byte {at}")
        at = end


def _fields(record: bytes, where: str) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/1.") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{where}: not a WARC record of the stated length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    n_bytes = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != n_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{where}: the payload does not match its length or digest")
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"), digest, n_bytes,
            payload if kind == "response" else None)
