"""Write web pages to WARC archives and read archives back.

Archives are plain text to Spark: records are written as lines that end in the
blank lines between WARC records, and read in splits. A reader that starts in
the middle of an archive cannot tell the start of a record from a payload that
quotes one. So every task emits all candidates with their offset and that of
their successor, and pointer jumping from the start of each file keeps those
that the chain of records reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlake.llm.components import staged
from wagerlake.session import work_folder
from wagerlake.sources.tables import read_table

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
_END = "\r\n\r\n"
_SPLIT = _END + "WARC/1."
_HEADER = re.compile(rb"(?:WARC/1\.)?\d\r\n(.*?)\r\n\r\n", re.S)
_CANDIDATES = "file string, block long, at long, size long, header int, length long, record_type string, " \
              "record_id string, refers_to string, uri string, digest string, payload binary"


def _field(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"\p{Cntrl}+", " "), F.lit("\r\n"))
                  ).otherwise("")


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as WARC records into a new folder.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, that
    with the smallest page_id is a response and the others revisit it; rows
    that repeat the smallest page_id are responses as well. Null pages have an
    empty payload, and an empty table gives no records.

    Only digests are shuffled to find repeats. Their list is stored first, so
    that Spark knows its size and sends it to the pages while it is small; a
    longer one is joined by shuffling the pages once.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                           F.sha2(payload, 256).alias("digest"))
    repeated = staged(records.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
                      .where("first_id < last_id").drop("last_id"), "repeated-pages")
    marked = records.join(repeated, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False)))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    body = F.when(F.col("revisit"), "").otherwise(F.col("payload"))
    line = F.concat(
        F.lit("WARC/1.1\r\n"), F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.lit(f"\r\nWARC-Date: {date}\r\n"), _field("WARC-Record-ID", record_id("page_id")),
        _field("WARC-Target-URI", F.col("url")),
        F.when(F.col("revisit"), F.concat(
            _field("WARC-Refers-To", record_id("first_id")),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(_END), body)
    marked.select(line.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _candidates(spark: SparkSession, path: str, content: str | None = None) -> DataFrame:
    """Everything that looks like a record: its place within its block and its
    header fields. ``content`` asks for the ``payload``, or for ``all`` bytes."""
    lines = (spark.read.option("lineSep", _SPLIT).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").cast("binary").alias("value")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at = None, 0
        names = [c.split()[0] for c in _CANDIDATES.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.string()] * 5, pa.binary()]
        for batch in batches:
            rows = []
            for file, block, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != place:
                    place, at = (file, block), 0
                header = _HEADER.match(value)
                fields = {}
                for line in header[1].decode("utf-8", "replace").split("\r\n") if header else ():
                    name, _, field = line.partition(":")
                    fields[name.strip().lower()] = field.strip()
                length = fields.get("content-length", "")
                payload = value[header.end():] if header else value
                length = int(length) if length.isdecimal() and len(length) < 16 else None
                whole = length is not None and length <= len(payload)
                digest = hashlib.sha256(payload[:length]).hexdigest() if whole else None
                if fields.get("warc-type") == "revisit":
                    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
                rows.append((file, block, at, len(value), header.end() if header else None, length,
                             fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-refers-to"),
                             fields.get("warc-target-uri"), digest,
                             value if content == "all" else payload[:length] if content and whole else None))
                at += len(value) + len(_SPLIT)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows
                                  else [pa.array([], t) for t in types], names=names)

    return lines.mapInArrow(parse, _CANDIDATES)


def _block_starts(candidates: DataFrame) -> DataFrame:
    """(file, block, base): the offset in its file of each block's first
    candidate. Offsets within blocks are known, so only the blocks' sizes are
    summed."""
    size = candidates.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size") + len(_SPLIT)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return size.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))


def _placed(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """``candidates`` with ``start``, the offset of their first byte in the
    file, and ``next``, where the following record starts."""
    # All but the first candidate of a file lack the magic that they were split at.
    magic = len(_SPLIT) - len(_END)
    content = F.col("base") + F.col("at")
    start = F.when(content == 0, 0).otherwise(content - magic)
    return (candidates.join(blocks, ["file", "block"]).withColumn("start", start)
            .withColumn("next", content + F.col("header") + F.col("length") + len(_END)).drop("base"))


def reachable_records(candidates: DataFrame) -> DataFrame:
    """(file, start) of the candidates (file, start, next) that the chain from
    the start of their file reaches. Each round doubles the distance that a
    jump covers, so a file of n records takes about log2(n) rounds."""
    jumps = staged(candidates.select("file", "start", "next").where("next > start"), "jumps")
    known = candidates.select("file", "start").distinct()
    reached = staged(known.where("start = 0"), "reached")
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        grown = staged(reached.union(further.join(known, ["file", "start"], "left_semi")).distinct(), "reached")
        if grown.count() == reached.count():
            return reached
        reached = grown
        second = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = staged(jumps.join(second, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "jumps")


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in a folder: (file, start, record_type,
    record_id, refers_to, uri, length, digest, payload).

    ``digest`` is the SHA-256 of the payload, of the one referred to for
    revisits. Text that looks like a record inside a payload stays part of that
    payload. A record cut off at the end of its file is left out, as is a file
    that does not begin with a record, and an empty folder gives no rows.
    """
    found = staged(_candidates(spark, path).select("file", "block", "at", "size", "header", "length"), "candidates")
    blocks = staged(_block_starts(found), "blocks")
    slim = _placed(found, blocks).select("file", "block", "at", "start", "next")
    # Payloads that quote the start of a record were split there. The parts of
    # such payloads are few, so they are found first; all others stay in place.
    order = Window.partitionBy("file").orderBy("start")
    owners = (slim.join(reachable_records(slim).withColumn("real", F.lit(True)), ["file", "start"], "left")
              .withColumn("owner", F.max(F.when(F.col("real"), F.col("start"))).over(order)))
    torn = owners.where("real is null").select("file", "owner").distinct()
    parts = staged(owners.join(torn, ["file", "owner"], "left_semi")
                   .select("file", "block", "at", "start", "owner", "real"), "parts")
    columns = ["file", "start", "record_type", "record_id", "refers_to", "uri", "length", "digest", "payload"]
    place = ["file", "block", "at"]
    whole = (_placed(_candidates(spark, path, "payload" if with_payload else None), blocks)
             .join(parts.where("real is null").select(place), place, "left_anti").where("digest is not null"))
    texts = (_candidates(spark, path, "all").join(parts.select(*place, "owner", F.col("start").alias("place")), place)
             .groupBy("file", F.col("owner").alias("start"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "header", "payload", "length", "record_type", "record_id",
                                                       "refers_to", "uri", "size"))).alias("parts")))
    return whole.select(columns).union(_joined(texts).select(columns))


def _joined(texts: DataFrame) -> DataFrame:
    """Records put together from the parts of their payload."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                first = row["parts"][0]
                if first["header"] is None or first["length"] is None:
                    continue
                raw = _SPLIT.encode().join(p["payload"] for p in row["parts"])
                payload = raw[first["header"]:][:first["length"]]
                torn = first["header"] + first["length"] > first["size"]
                if torn and len(payload) == first["length"]:
                    rows.append((row["file"], row["start"], *(first[n] for n in ("record_type", "record_id", "refers_to", "uri")),
                                 first["length"], hashlib.sha256(payload).hexdigest(), payload))
            types = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
            names = ["file", "start", "record_type", "record_id", "refers_to", "uri", "length", "digest", "payload"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 9, types)], names=names)

    return texts.mapInArrow(join, "file string, start long, record_type string, record_id string, refers_to string, "
                                  "uri string, length long, digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages``, read the archives back, and describe each record."""
    path = work_folder(spark, "archives")
    write_pages(read_table(spark, folder, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = staged(read_records(spark, path, with_payload=False).select(
        number("record_id").alias("page_id"), "length", "digest", "record_type", number("refers_to").alias("refers_to")),
        "records")
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "digest").agg(
        F.max("length").alias("original_length"))
    return records.join(originals, ["refers_to", "digest"], "left").select(
        "page_id", F.coalesce("original_length", "length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")
