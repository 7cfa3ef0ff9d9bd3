"""WARC archives in which equal payloads are stored once.

Records are matched by their payloads' digests.  One record of equal ones is
kept as the response, and the others become revisits that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: What a revisit record says about itself.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Most records in one archive file, and most bytes of them (a larger record has a file of its own).
RECORDS_PER_FILE, FILE_BYTES = 1000, 256 << 20
#: Bytes of payloads that a reader hands on together.
BATCH_BYTES = 8 << 20
#: Values of the hash that tells most unrepeated payloads from others; its table goes to every task.
FILTER_VALUES = 1 << 20


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32, as WARC writes it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame) -> DataFrame:
    """(record_id, url, payload) of ``page_id, url, html`` rows; a null page is an empty payload."""
    return pages.select(F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).alias("payload"))


def resolve_revisits(records: DataFrame, least_bytes: int = 0, filter_values: int = FILTER_VALUES) -> DataFrame:
    """Add ``payload_digest, record_type, refers_to`` to records.

    Of equal payloads of at least ``least_bytes``, the one with the largest
    ``record_id`` is the response and the others refer to it.  Repeats of that
    record, and records of which none has an id, are all responses.  Payloads
    that occur once stay where they are, apart from the few that share a hash
    with a repeated one.
    """
    digest = base32_sha1(F.col("payload"))
    headers = records.where(F.octet_length("payload") >= least_bytes).select("record_id", digest.alias("payload_digest"))
    repeated = (headers.groupBy("payload_digest").agg(F.max("record_id").alias("_kept"), F.count("*").alias("_rows"))
                .where("_rows > 1 and _kept is not null").select("payload_digest", "_kept").checkpoint())
    value = F.pmod(F.xxhash64("payload_digest"), F.lit(filter_values))
    shared = repeated.select(value.alias("_value"), F.lit(True).alias("_shared")).distinct()
    marked = (records.withColumn("payload_digest", digest).withColumn("_value", value)
              .join(F.broadcast(shared), "_value", "left").drop("_value"))
    # The join moves payloads, so it gets only those that may be repeated.
    joined = marked.where("_shared").join(repeated, "payload_digest", "left")
    alone = marked.where("_shared is null").withColumn("_kept", F.lit(None).cast(repeated.schema["_kept"].dataType))
    revisit = F.col("_kept").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("_kept"))
    return (joined.unionByName(alone).withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("_kept"))).drop("_kept", "_shared"))


def _name(value: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), value.cast("string"), F.lit(">"))


def write_archive(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE,
                  file_bytes: int = FILE_BYTES) -> None:
    """Write resolved records as gzipped WARC files below a new folder.

    No file holds more than ``records_per_file`` records or, unless it has only
    one, ``file_bytes`` bytes of them.  Every record gets fresh headers.  A response holds an HTTP response with
    its payload, a revisit holds none.  The record's end mark is the line
    separator of Spark's text writer, so any storage that Spark reaches will do.
    """
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload"), F.lit(END * 2), "payload")
    block = F.when(revisit, "").otherwise(http)
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": _name(F.col("record_id")),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": _name(F.col("refers_to")),
        "WARC-Profile": F.when(revisit, PROFILE),
        "Content-Type": F.when(~revisit, "application/http; msgtype=response"),
        "Content-Length": F.octet_length("_block"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    # Of so many rows in a task, no more can be large ones; each size's share of a file follows from that.
    size = F.greatest(F.octet_length("_block"), F.lit(1)).cast("bigint")
    rows = F.greatest(F.lit(1), F.lit(file_bytes) / F.pow(F.lit(2), F.ceil(F.log2(size)))).cast("bigint")
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    volume = F.when(size * records_per_file <= file_bytes, "small").otherwise(F.concat_ws("-", rows, F.floor(row / rows)))
    (records.withColumn("_block", block)
     .select(F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END * 2), "_block").alias("value"), volume.alias("volume"))
     .write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .partitionBy("volume").text(path))


def parse(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an open archive; header names are in lower case."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) != size or file.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload binary"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in a folder.

    A response's digest is computed from the payload that was read, and one that
    differs from the header's is an error; a revisit has no payload.
    """
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORD.split(", ")])

    def bare(name: str | None) -> str | None:
        return name and name.removeprefix("<urn:record:").removesuffix(">")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for headers, block in parse(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    digest, payload = headers["warc-payload-digest"].removeprefix("sha1:"), None
                    if headers["warc-type"] != "revisit":
                        payload = block.partition(b"\r\n\r\n")[2]
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"record {headers.get('warc-record-id')} isn't what was written")
                    rows.append({"record_id": bare(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"),
                                 "record_type": headers["warc-type"], "refers_to": bare(headers.get("warc-refers-to")),
                                 "payload_digest": digest, "payload": payload})
                    held += len(payload or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", "true").load(path).select("content")
            .mapInArrow(run, RECORD))


def record_payloads(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes``: a response's own, and for a revisit those of the response it refers to."""
    own = records.withColumn("_bytes", F.octet_length("payload").cast("bigint")).drop("payload").checkpoint()
    originals = (own.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"))
                 .agg(F.max("_bytes").alias("_theirs")))
    revisits = own.where("record_type = 'revisit'")
    wanted = originals.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi").checkpoint()
    return own.join(wanted, "refers_to", "left").withColumn("payload_bytes", F.coalesce("_bytes", "_theirs")).drop("_bytes", "_theirs")
