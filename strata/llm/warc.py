"""WARC archives: written by Spark's text writer, read back with verified record boundaries.

A payload may hold text that looks like the start of a record. So reading tasks only note
candidates: every place that starts like a record, with the place where its successor must start.
Pointer jumping from the start of each file then keeps the candidates that the chain reaches.
Candidates that simply follow each other are joined into runs first, so the jumps are as many as
the false starts need, not as many as the records.
"""

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, written

LINE = "\r\n"
START = b"WARC/1."
#: Bytes of a file that one task searches, and that it reads at once.
RANGE_BYTES = 16 << 20
READ_BYTES = 4 << 20
#: Bytes read beyond the range for a header that ends there; twice as many each time that is not enough.
AHEAD_BYTES = 1 << 20
HEADER_END = b"\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)")
#: Payloads below this size are always stored whole.
LEAST_REVISIT = 1000


def record_text(page_id: Column, url: Column, date: str, payload: Column, digest: Column, refers_to: Column) -> Column:
    """One record without its closing blank lines: response, or revisit where ``refers_to`` is set."""
    revisit = refers_to.isNotNull()
    target = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(LINE * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    head = [f"WARC/1.1{LINE}WARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
            f"{LINE}WARC-Date: {date}{LINE}WARC-Record-ID: <urn:page:", F.coalesce(page_id.cast("string"), F.lit("")),
            f">{LINE}WARC-Target-URI: ", target, f"{LINE}WARC-Payload-Digest: sha1:", digest,
            F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">"))).otherwise(""),
            f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: ", F.octet_length(block).cast("string"), LINE * 2]
    return F.concat(*[F.lit(part) if isinstance(part, str) else part for part in head], block)


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per row of ``pages`` into WARC files below ``path``, a folder not in use yet.

    Of equal payloads of at least LEAST_REVISIT bytes, the row with the largest id holds the
    payload and the others refer to it. A null payload counts as empty; null ids and URLs are
    written as empty ones. Other columns are ignored. An empty table makes files without records.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    large = rows.filter(F.octet_length("payload") >= LEAST_REVISIT)
    repeated = written(large.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                       .filter("copies > 1").select("digest", "first_id"), "warc-repeated")
    marked = rows.join(broadcast_if_small(repeated), "digest", "left")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first_id")), F.col("first_id"))
    record = record_text(F.col("page_id"), F.col("url"), date, F.col("payload"), F.col("digest"), refers_to)
    # A record ends with two line breaks, which the writer puts after each row.
    marked.select(record.alias("value")).write.option("lineSep", LINE * 2).text(path)


def opened(path: str):
    from pyarrow.fs import FileSystem

    system, name = FileSystem.from_uri(path)
    return system.open_input_file(name)


def candidates(files: DataFrame) -> DataFrame:
    """(path, at, next): every place in ``files`` (path, length) where a record may start."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                found = []
                with opened(path) as file:
                    file.seek(start)
                    data = file.read(RANGE_BYTES + len(START) - 1)
                    at, end, length, ahead = data.find(START), -1, None, AHEAD_BYTES
                    while 0 <= at < RANGE_BYTES:
                        # Starts before the same header end share what was found for the first of them.
                        if end < at:
                            end = data.find(HEADER_END, at)
                            while end < 0 and (more := file.read(ahead)):
                                known, data, ahead = len(data), data + more, 2 * ahead
                                end = data.find(HEADER_END, max(at, known - len(HEADER_END) + 1))
                            if end < 0:
                                break
                            length = CONTENT_LENGTH.search(data, at, end + 2)
                        elif length and length.start() < at:
                            length = CONTENT_LENGTH.search(data, at, end + 2)
                        if length:
                            found.append((path, start + at, start + end + int(length[1]) + 2 * len(HEADER_END)))
                        at = data.find(START, at + 1)
                yield pd.DataFrame(found, columns=["path", "at", "next"])

    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start"))
    return ranges.repartition("path", "start").mapInPandas(search, "path string, at long, next long")


def reachable(found: DataFrame, files: DataFrame) -> DataFrame:
    """The candidates that the chain of records from the start of each file reaches.

    A chain that ends before its file does means a damaged archive, which is an error.
    """
    in_file = Window.partitionBy("path").orderBy("at")
    found = written(found, "warc-candidates")
    follows = F.coalesce(F.lag("next").over(in_file) == F.col("at"), F.lit(False))
    leads = F.coalesce(F.lead("at").over(in_file) == F.col("next"), F.lit(False))
    linked = found.select("path", "at", "next", follows.alias("follows"), leads.alias("leads"))
    targets = linked.filter("not leads").select("path", F.col("next").alias("at")).distinct().withColumn("target", F.lit(True))
    # A run starts where a record does not follow its neighbour, or where a jump lands.
    heads = F.when(~F.col("follows") | F.col("target").isNotNull(), F.col("at"))
    linked = written(linked.join(targets, ["path", "at"], "left")
                     .select("path", "at", "next", F.max(heads).over(in_file).alias("run")), "warc-runs")
    jumps = written(linked.groupBy("path", "run").agg(F.max_by("next", "at").alias("next")), "warc-jumps")
    lengths = files.select("path", F.col("length"))
    reached = written(jumps.filter("run = 0").select("path", "run"), "warc-reached")
    step, known = jumps, reached.count()
    while True:
        landed = reached.join(step, ["path", "run"]).select("path", F.col("next").alias("run")).join(jumps.select("path", "run"), ["path", "run"])
        reached = written(reached.unionByName(landed).distinct(), "warc-reached")
        if (count := reached.count()) == known:
            break
        known = count
        onward = step.select("path", F.col("run").alias("next"), F.col("next").alias("onward"))
        step = written(step.join(onward, ["path", "next"]).select("path", "run", F.col("onward").alias("next")), "warc-jumps")
    ends = reached.join(jumps, ["path", "run"]).join(jumps.select("path", F.col("run").alias("next")), ["path", "next"], "left_anti")
    whole = ends.join(lengths, "path").filter("next = length").count()
    if whole != lengths.filter("length > 0").count():
        raise ValueError("an archive is damaged: the chain of its records ends before the file does")
    return linked.join(broadcast_if_small(reached), ["path", "run"], "left_semi").select("path", "at", "next")


RECORD = "path string, at long, record_type string, record_id string, url string, digest string, refers_to string, payload_bytes long, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``, with their payloads.

    Columns: path, at (offset in the file), record_type, record_id, url, digest and refers_to as
    the headers give them, payload_bytes (also for a revisit, from its stored HTTP header) and
    payload (null for a revisit).
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, data, first = None, None, b"", 0
        for batch in batches:
            rows, size = [], 0
            for path_, at, after in zip(*[column.to_pylist() for column in batch.columns]):
                if path_ != name:
                    if file:
                        file.close()
                    name, file, data = path_, opened(path_), b""
                if not first <= at <= after <= first + len(data):
                    file.seek(at)
                    first, data = at, file.read(max(after - at, READ_BYTES))
                rows.append((path_, at, *parsed(data[at - first:after - first])))
                size += after - at
                if size >= READ_BYTES:
                    yield record_batch(rows)
                    rows, size = [], 0
            yield record_batch(rows)
        if file:
            file.close()

    files = written(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                    .select("path", "length").filter("length > 0"), "warc-files")
    kept = reachable(candidates(files), files)
    nearby = kept.withColumn("part", F.expr(f"at div {RANGE_BYTES}")).repartition("path", "part")
    return nearby.sortWithinPartitions("path", "at").select("path", "at", "next").mapInArrow(fetch, RECORD)


def parsed(record: bytes) -> tuple:
    """The fields of RECORD from record_type on."""
    header, _, block = record[:-len(HEADER_END)].partition(HEADER_END)
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in header.decode("utf-8", "replace").split(LINE)[1:])}
    http, _, payload = block.partition(HEADER_END)
    revisit = fields.get("warc-type") == "revisit"
    stored = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", http)
    return (fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest"), fields.get("warc-refers-to"),
            int(stored[1]) if revisit and stored else len(payload), None if revisit else payload)


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)
