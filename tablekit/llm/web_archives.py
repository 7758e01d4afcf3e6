"""Store crawled pages as WARC files and index what they hold by address and time.

``write_archives`` writes one record for each page.  A payload that several
pages share is stored once; the others refer to it.  ``index_archives`` reads
archives back: each file gives a run of captures sorted by address and time,
and the runs are merged into one index in which every address has its history
in order, with the place of each record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.tables import table_path, workspace, write_table

# About how large an archive gets; one is read whole by a task.
ARCHIVE_BYTES = 32 << 20
# A payload on more than one in so many pages is spread over the tasks; there are fewer such payloads than this.
COMMON = 1000
# Captures that one task merges.
MERGED_ROWS = 250_000
CAPTURED_AT = "2025-01-15 00:00:00"

_LINE = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ADDRESS = re.compile(r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?([^#]*)", re.DOTALL)
_CAPTURE = (
    "url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, file string, offset long, length long"
)
_ORDER = ["url_key", "captured_at", "page_id", "file", "offset"]


def _digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 40 bits are eight digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_name(page_id: Column) -> Column:
    """A UUID that holds the page's id; one of its own stands for null."""
    digits = F.lpad(F.hex(page_id.cast("long")), 16, "0")
    name = F.concat(F.lit("00000000-"), F.substring(digits, 1, 4), F.lit("-8000-8000-"), F.substring(digits, 5, 12))
    return F.concat(F.lit("<urn:uuid:"), F.coalesce(name, F.lit("00000001-0000-8000-8000-000000000000")), F.lit(">"))


def _page_of(name: str) -> int | None:
    parts = name.strip("<>").removeprefix("urn:uuid:").split("-")
    if parts[0] != "00000000":
        return None
    page = int(parts[1] + parts[4], 16)
    return page - (1 << 64 if page >> 63 else 0)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) into files of about ``archive_bytes`` under ``path``.

    Of pages with equal payloads, that with the smallest ``page_id`` holds the
    payload and the others are revisits of it.  Rows that repeat this id all
    hold it.  A null payload is empty; null ids come after all others.  White
    space in addresses is percent-encoded, and a null address is left out.
    ``captured_at`` is each page's time (null: 1970).  Other columns are
    ignored.  An empty table gives no records.
    """
    spark, work = pages.sparkSession, workspace(pages.sparkSession, "payloads")
    html = F.coalesce("html", F.lit("")).cast("binary")
    time = captured_at if captured_at is not None else F.lit(CAPTURED_AT)
    time = F.coalesce(time.cast("timestamp_ntz").cast("string"), F.lit("1970-01-01 00:00:00"))
    rows = pages.select("page_id", "url", html.alias("payload"), time.alias("time")).withColumns({"digest": _digest(F.col("payload")), "size": F.octet_length("payload")})

    write_table(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"), F.first("size").alias("size")), f"{work}/all")
    payloads = spark.read.parquet(f"{work}/all")
    total, size = payloads.agg(F.sum("copies"), F.sum(F.col("copies") * F.col("size"))).first()
    # A table of its own shows Spark how small it is; then no payload has to move to be joined.
    write_table(payloads.where("copies > 1"), f"{work}/repeated")
    repeated = spark.read.schema(payloads.schema).parquet(f"{work}/repeated").select("digest", "first", "copies")
    common = F.col("copies") * COMMON > (total or 0)
    rows = rows.join(F.broadcast(repeated.where(common).select("digest", F.col("first").alias("common_first"), F.lit(True).alias("common"))), "digest", "left")
    key = F.when(F.col("common"), F.concat_ws(" ", "page_id", "url")).otherwise(F.col("digest"))
    rows = rows.withColumn("key", key).join(repeated.where(~common).select(F.col("digest").alias("key"), "first"), "key", "left")
    first = F.coalesce("common_first", "first")
    revisit = first.isNotNull() & ~F.col("page_id").eqNullSafe(first)

    url = F.col("url")
    for space in " \t\r\n":
        url = F.replace(url, F.lit(space), F.lit(f"%{ord(space):02X}"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.col("size").cast("string"), F.lit(_LINE * 2))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_name(F.col("page_id"))),
        ("WARC-Date", F.concat(F.replace("time", F.lit(" "), F.lit("T")), F.lit("Z"))),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, _REVISIT)),
        ("WARC-Refers-To", F.when(revisit, _record_name(first))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.length(answer) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit("")) for name, value in fields]
    record = F.concat(F.lit(f"WARC/1.1{_LINE}"), *lines, F.lit(_LINE), answer, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    # Each record ends with two line ends, which the writer puts behind every row.
    per_file = max(1, archive_bytes * (total or 1) // max(size or 1, 1))
    rows.select(record.alias("value")).write.option("lineSep", _LINE * 2).option("maxRecordsPerFile", per_file).text(path)


def url_key(url: str) -> str:
    """An address with its host from the top down (``com,example)/a``), in lower case, without scheme and fragment."""
    found = _ADDRESS.match(url.lower())
    return f"{','.join(reversed(found[1].split('.')))}){found[2] or '/'}" if found else url.lower()


def records(archive: bytes) -> Iterator[tuple[dict[str, str], int, int, int]]:
    """Each record of an archive: its fields, where it begins, and where its block begins and ends."""
    place = 0
    while place < len(archive):
        end = archive.find(b"\r\n\r\n", place)
        if end < 0 or archive[place : place + 5] != b"WARC/":
            raise ValueError(f"no record at byte {place}")
        lines = archive[place:end].decode().split(_LINE)[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = end + 4
        yield fields, place, block, block + int(fields["content-length"])
        place = block + int(fields["content-length"]) + 4


def _capture(archive: bytes, fields: dict[str, str], place: int, block: int, end: int, file: str) -> tuple:
    body = archive.index(b"\r\n\r\n", block, end) + 4
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", archive[block:body])[1])
    else:
        size = end - body
        if base64.b32encode(hashlib.sha1(memoryview(archive)[body:end]).digest()).decode() != digest:
            raise ValueError(f"{file}: the payload at byte {body} does not match its digest")
    target = fields.get("warc-refers-to")
    return (
        url_key(fields.get("warc-target-uri", "")), fields["warc-date"], _page_of(fields["warc-record-id"]), fields["warc-type"],
        size, digest, _page_of(target) if target else None, file, place, end + 4 - place,
    )


def merged_order(keys: list[tuple]) -> list[int]:
    """The places of ``keys`` in ascending order, by merging the runs that are in order already.

    The runs meet in a loser tree: each inner node keeps the loser of its
    match, so the next smallest key takes one comparison for each level.
    """
    starts = [k for k in range(len(keys)) if not k or keys[k] < keys[k - 1]]
    ends, size = [*starts[1:], len(keys)], len(starts)
    # A run that has ended loses against all others.
    head = lambda run: (0, keys[starts[run]]) if starts[run] < ends[run] else (1,)
    heads, losers = [head(run) for run in range(size)], [None] * size

    def play(run: int) -> int | None:
        node = (run + size) // 2
        while node:
            if losers[node] is None:  # the first to come waits for the other
                losers[node] = run
                return None
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = next((x for x in [play(run) for run in range(size)] if x is not None), None)
    order = []
    for _ in keys:
        order.append(starts[winner])
        starts[winner] += 1
        heads[winner] = head(winner)
        winner = play(winner)
    return order


def index_archives(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read all archives under ``path`` and write an index of their captures, in order of address and time, at ``index_path``.

    The order runs through the index files by name; Spark may read them in another.
    Returns the index: url_key, captured_at, page_id, record_type,
    payload_bytes and payload_digest (of the full payload), refers_to (the page
    that holds a revisit's payload), and the record's file, offset and length.
    Captures of one address at one time are in order of page_id, null first.
    Payloads are checked against their digests; a damaged archive is an error.
    Archives without records give an empty index.
    """

    def capture(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _CAPTURE.split(", ")]
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                archive = content.as_py()
                run = [_capture(archive, *record, file) for record in records(archive)]
                run.sort(key=lambda x: (x[0], x[1], x[2] is not None, x[2] or 0, x[8]))
                if run:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*run, strict=True)), strict=True)), spark_types)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            columns = [table.column(name).to_pylist() for name in _ORDER]
            columns[2] = [(x is not None, x or 0) for x in columns[2]]
            yield from table.take(merged_order(list(zip(*columns, strict=True)))).combine_chunks().to_batches()

    kinds = {"string": pa.string(), "long": pa.int64()}
    spark_types = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in _CAPTURE.split(", ")])
    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    runs = f"{workspace(spark, 'captures')}/runs"
    write_table(files.mapInArrow(capture, _CAPTURE), runs)
    captures = spark.read.schema(_CAPTURE).parquet(runs)
    parts = captures.count() // MERGED_ROWS + 1
    merged = captures.repartitionByRange(parts, *_ORDER).mapInArrow(merge, _CAPTURE)
    time = F.replace("captured_at", F.lit("Z"), F.lit("")).cast("timestamp_ntz")
    write_table(merged.withColumn("captured_at", time), index_path)
    return spark.read.schema(merged.withColumn("captured_at", time).schema).parquet(index_path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold for each page."""
    base = workspace(spark, "archives")
    write_archives(spark.read.parquet(table_path(root, "pages")), f"{base}/warc")
    index = index_archives(spark, f"{base}/warc", f"{base}/index")
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(name for name in index.columns if name not in first))
