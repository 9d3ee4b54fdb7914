"""WARC archives of web pages, compressed record by record with a shared dictionary.

An archive starts with a skippable Zstandard frame that embeds a dictionary
trained on the archive's own first records. Each record follows as a frame of
its own, so that it can be read alone. A payload that occurs again becomes a
revisit record, which names the page that keeps the payload.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm.batches import pieces, texts
from eventcast.llm.files import open_file, write_new
from eventcast.session import run_dir

#: Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 1000
#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, TRAINING_BYTES = 65_536, 3_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = b"\r\n"


def record(page, url: str | None, payload: bytes, digest: str, response, date: str) -> bytes:
    """One record; ``response`` is the page that holds the payload, or None if this one does."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if response is None else http
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": address,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if response is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{response}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode("utf-8", "surrogatepass") + CRLF + block + CRLF + CRLF


def archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes of an archive: the dictionary's frame, then one frame per record."""
    import zstandard

    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= TRAINING_BYTES:
            break
    samples = [r[:DICTIONARY_BYTES] for r in first]
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8 + 256), samples, k=256, d=8)
    except zstandard.ZstdError:  # too few records to learn from: they are the dictionary
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes()
    compress = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_checksum=True).compress
    yield from map(compress, chain(first, records))


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive."""
    import zstandard

    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True) as stream:
        data = b""
        while True:
            while (end := data.find(CRLF + CRLF)) < 0:
                if not (more := stream.read(1 << 20)):
                    if data:
                        raise ValueError("the archive ends within a record")
                    return
                data += more
            fields = dict(line.split(": ", 1) for line in data[:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
            start, length = end + 4, int(fields["Content-Length"])
            parts, have = [data], len(data)
            while have < start + length + 4 and (more := stream.read(1 << 20)):
                parts.append(more)
                have += len(more)
            data = b"".join(parts)
            yield fields, data[start : start + length]
            data = data[start + length + 4 :]


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", date: dt.datetime | None = None
) -> DataFrame:
    """Write a record per page and return (archive, records) of the files.

    A null page is an empty payload, and a null address becomes one made of the
    page's id. Of the pages with an equal payload of at least 1000 bytes, the
    one with the largest id keeps it. Without ``date`` the records bear the time
    of this call.
    """
    day = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    holders = (
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder")
    )
    linked = rows.join(holders, "digest", "left").withColumn("holder", F.expr("CASE WHEN holder <> page THEN holder END"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for part in pieces(batch, "html"):
                    columns = (part.column(c).to_pylist() for c in ("page", "url", "digest", "holder"))
                    for page, address, digest, holder, body in zip(*columns, texts(part, "html")):
                        count += 1
                        yield record(page, address, body.encode("utf-8", "surrogatepass"), digest, holder, day)

        if (one := next(stream := records(), None)) is not None:
            name = write_new(folder, ".warc.zst", archive(chain([one], stream)))
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return linked.select("page", "url", "html", "digest", "holder").mapInArrow(write, "archive string, records bigint").checkpoint()


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every record in the files.

    The digest of a response is taken from the payload anew and must equal the
    one in its header; a revisit holds no payload, so its header counts.
    """

    def described(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(CRLF + CRLF)
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b"Content-Length: ")[2])
        if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        number = lambda name: int(fields[name][10:-1]) if name in fields and fields[name] != "<urn:page:None>" else None
        return {
            "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        }

    form = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    arrow = pa.schema([(n, pa.int64() if t == "bigint" else pa.string()) for n, t in (c.split() for c in form.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with open_file(folder, name) as file:
                    found = []
                    for fields, block in read_archive(file):
                        found.append(described(fields, block))
                        if len(found) == 5000:
                            yield pa.RecordBatch.from_pylist(found, arrow)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, arrow)

    return archives.repartition(archives.count() or 1, "archive").mapInArrow(read, form)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe the records read back."""
    target = run_dir(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_records(archives, target)
