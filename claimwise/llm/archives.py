"""Web pages to WARC archives and back, with a globally ordered capture index.

Pages are written as WARC 1.0 records by Spark's own text writer, compressed by
file, and read back whole file by file. A payload of ``LEAST_SHARED`` bytes or
more that occurs again is stored once: the page with the smallest id holds it,
the others are revisits that refer to it.

Every archive file gives one run of index entries, sorted by URL key and time.
The entries are dealt into key ranges, and in each range a loser tree merges the
runs, so the ranges together are the capture history of every URL in order. A
range holds index entries only, never payloads, and one URL's history may span
ranges.

Defined results: a NULL page is an empty payload; a NULL URL becomes a URN of the
page's id. A NULL id or capture time is written as ``MISSING`` and read back as
NULL, which sorts first; such a page is never a revisit for want of an id. Repeated rows are records of their own.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.tables import small_side, stored
from claimwise.session import run_folder

LEAST_SHARED = 100
PAGES_PER_FILE = 5_000
END_OF_RECORD = "\r\n\r\n"
MISSING = "-"

CAPTURES = (
    "url_key string, captured_at string, page_id long, url string, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long, run string, offset long"
)
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: str) -> str:
    """The URL with its host reversed (``org,example)/path``), so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower() if host else url.lower()


def _record(payload: Column) -> Column:
    """One WARC record as text; the writer adds the blank lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    held = F.when(revisit, "").otherwise(payload)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit(MISSING)))
    target = F.coalesce(F.regexp_replace("url", "[\\x00-\\x20\\x7F]+", "%20"), urn(F.col("page_id")))
    return F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), urn(F.col("page_id")), F.lit(">"))),
        line("WARC-Target-URI", target),
        line("WARC-Date", F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(MISSING))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("X-Payload-Length", F.col("size")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<"), urn(F.col("refers_to")), F.lit(">")))).otherwise(""),
        line("Content-Length", F.octet_length(held)),
        F.lit("\r\n"),
        held,
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages(page_id, url, html, captured_at)`` as archives under ``folder``, a new folder."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    facts = {"digest": F.sha2(payload, 256), "size": F.octet_length(payload)}
    hashed = stored(pages.select("page_id", *[c.alias(k) for k, c in facts.items()]).filter(F.col("size") >= LEAST_SHARED), "page-digests")
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = hashed.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()
    revisits = small_side(stored(revisits, "page-revisits"))
    records = pages.withColumns(facts).join(revisits, "page_id", "left").select(_record(payload).alias("value"))
    records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)


def _parse(name: str, packed: bytes) -> Iterator[dict]:
    """The index entries of one archive file, with length and digest taken from the payloads read."""
    data = zlib.decompress(packed, 31) if packed[:2] == b"\x1f\x8b" else packed
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(x.split(": ", 1) for x in data[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        revisit = head["WARC-Type"] == "revisit"
        held = data[body:end]
        page, captured = head["WARC-Record-ID"][10:-1], head["WARC-Date"]
        yield {
            "url_key": url_key(head["WARC-Target-URI"]),
            "captured_at": None if captured == MISSING else captured,
            "page_id": None if page == MISSING else int(page),
            "url": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"],
            "payload_bytes": int(head["X-Payload-Length"]) if revisit else len(held),
            "payload_digest": head["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(held).hexdigest(),
            "refers_to": int(head["WARC-Refers-To"][10:-1]) if revisit else None,
            "run": name,
            "offset": at,
        }
        at = end + len(END_OF_RECORD)


_SCHEMA = pa.schema(
    [(n, pa.int64() if kind == "long" else pa.string()) for n, kind in (c.split() for c in CAPTURES.split(", "))]
)


def _key(entry: dict) -> tuple:
    return tuple((entry[c] is not None, entry[c]) for c in ORDER)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            entries = sorted(_parse(batch.column("path")[i].as_py(), batch.column("content")[i].as_py()), key=_key)
            yield pa.RecordBatch.from_pylist(entries, _SCHEMA)


def merge_runs(runs: Iterable[Iterable[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each step replays one path of ``log2(runs)`` matches."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    keys = [(h is None, _key(h) if h else (), i) for i, h in enumerate(heads)]
    n = len(sources)
    losers = [-1] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
    best = winners[1] if n > 1 else 0
    while n and not keys[best][0]:
        yield heads[best]
        heads[best] = head = next(sources[best], None)
        keys[best] = (head is None, _key(head) if head else (), best)
        node = (best + n) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[dict]] = {}
    for batch in batches:
        for entry in batch.to_pylist():
            runs.setdefault(entry["run"], []).append(entry)
    for run in runs.values():
        run.sort(key=_key)  # the shuffle keeps a run's blocks whole but may reorder them
    merged: list[dict] = []
    for entry in merge_runs(runs.values()):
        merged.append(entry)
        if len(merged) == 10_000:
            yield pa.RecordBatch.from_pylist(merged, _SCHEMA)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, _SCHEMA)


def capture_index(spark, folder: str) -> DataFrame:
    """Every record of the archives under ``folder``, ordered by URL key and time over all partitions."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = stored(files.mapInArrow(_read_runs, CAPTURES), "capture-runs")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(ranges, *ORDER).mapInArrow(_merge_range, CAPTURES)


def archive_round_trip_job(spark, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list the capture of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    folder = run_folder(spark, "archives")
    # The pages hold no capture time; their ids are in order of capture.
    write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.col("page_id") + F.lit(1_700_000_000))), folder)
    return capture_index(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
