"""WARC archives of crawled pages, and their capture index.

Pages are written as WARC 1.1 response records.  A page whose payload
was archived before becomes a revisit record, which names the first capture
instead of repeating the payload.  The archives are text files of a Spark
write: a record ends with two line ends, which is the separator of the rows.

The index lists every capture by URL key and time.  Each archive gives one
run that is sorted where the archive is read.  The runs are dealt out by
key range, and the owner of a range merges its runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

RECORD_END = "\r\n\r\n"
#: Records of one archive file at most, so that a task can read it whole.
RECORDS_A_FILE = 4_000
#: Capture time of page 0 where the pages have none; later ids are a second apart each.
FIRST_CAPTURE = datetime(2020, 1, 1, tzinfo=timezone.utc)

CAPTURE = ("page_id long, url_key string, captured_at string, url string, record_type string, "
           "payload_bytes long, payload_digest string, refers_to long, archive string, offset long")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the top level down, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").lower().removeprefix("www.")
    except ValueError:
        return f"){url}"
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + query


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_text(value: str | None) -> str:
    """A value on one header line."""
    return (value or "").replace("\r", "%0D").replace("\n", "%0A")


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, least: int) -> str:
    payload = (html or "").encode()
    at = FIRST_CAPTURE + timedelta(seconds=(page_id or 0) % 2_000_000_000)
    revisit = refers_to is not None and refers_to != page_id and len(payload) >= least
    name = "" if page_id is None else str(page_id)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {at:%Y-%m-%dT%H:%M:%SZ}",
            f"WARC-Target-URI: {_header_text(url)}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            f"X-Payload-Length: {len(payload)}", "Content-Type: text/html; charset=utf-8"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>", "Content-Length: 0"]
        return "\r\n".join(head) + RECORD_END
    return "\r\n".join([*head, f"Content-Length: {len(payload)}"]) + RECORD_END + (html or "")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``.

    Of equal payloads of at least ``least_bytes`` bytes the smallest page_id
    is the response, the others revisit it.  A null html is empty; a null url
    has an empty target.  Rows that repeat page_id and html are all responses.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumn("sha", F.unhex(F.sha1(F.col("html").cast("binary"))))
    # Only payloads that occur again need a join.
    again = (own.select("page_id", "sha").groupBy("sha").agg(F.min("page_id").alias("refers_to"),
                                                             F.count("*").alias("n"))
             .filter("n > 1").drop("n"))

    def records(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_record(*row, least_bytes) for row in rows], pa.string())], ["value"])

    (own.join(again, "sha", "left").select("page_id", "url", "html", "refers_to")
     .mapInArrow(records, "value string").write
     .option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, payload) of each record, found by its Content-Length."""
    end, at = RECORD_END.encode(), 0
    while at < len(data):
        split = data.index(end, at)
        lines = data[at:split].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        begin = split + len(end)
        stop = begin + int(headers["Content-Length"])
        yield at, headers, data[begin:stop]
        at = stop + len(end)


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted runs through a loser tree.

    Each inner node keeps the loser of the match below it, so the next item
    needs one match on each level of the path from the last winner's leaf.
    """
    k = len(runs)
    if not k:
        return
    place = [0] * k

    def head(run: int) -> tuple:
        return (0, runs[run][place[run]], run) if place[run] < len(runs[run]) else (1, (), run)

    losers = [-1] * k

    def play(run: int) -> int:
        """Take a run up from its leaf; the winner, or -1 where one waits."""
        node = (run + k) // 2
        while node:
            if losers[node] == -1:
                losers[node] = run
                return -1
            if head(losers[node]) < head(run):
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while head(winner)[0] == 0:
        yield runs[winner][place[winner]]
        place[winner] += 1
        winner = play(winner)


def _page(name: str) -> int | None:
    name = name.removeprefix("<urn:page:").removesuffix(">")
    return int(name) if name else None


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of the archives under ``path``; each archive's are sorted.

    Length and digest of a response come from the payload as read.
    """
    def captures(batches):
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for offset, head, payload in read_records(data.as_buffer().to_pybytes()):
                    uri = head["WARC-Target-URI"]
                    revisit = head["WARC-Type"] == "revisit"
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and digest != _digest(payload):
                        raise ValueError(f"damaged payload in {name} at byte {offset}")
                    rows.append((_page(head["WARC-Record-ID"]), url_key(uri), head["WARC-Date"], uri,
                                 head["WARC-Type"], int(head["X-Payload-Length"]) if revisit else len(payload),
                                 digest, _page(head["WARC-Refers-To"]) if revisit else None, name, offset))
                rows.sort(key=lambda r: (r[1], r[2], r[9]))
                kinds = (pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                names = [c.split()[0] for c in CAPTURE.split(", ")]
                columns = zip(*rows) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(captures, CAPTURE)


def capture_index(captures: DataFrame) -> DataFrame:
    """Captures in global order of URL key and time.

    Partitions hold ascending key ranges; ``run_order`` ascends within each.
    """
    def merged(batches):
        tables = list(batches)
        if not tables:
            return
        table = pa.Table.from_batches(tables)
        runs: dict[str, list] = {}
        keys = zip(*(table[c].to_pylist() for c in ("url_key", "captured_at", "archive", "offset")))
        for row, (key, at, archive, offset) in enumerate(keys):
            runs.setdefault(archive, []).append((key, at, archive, offset, row))
        for run in runs.values():
            run.sort()  # runs arrive in order but for blocks that the shuffle swapped
        order = pa.array([item[-1] for item in merge_runs(list(runs.values()))], pa.int64())
        out = table.take(order).append_column("run_order", pa.array(range(len(order)), pa.int64()))
        yield from out.to_batches()

    checkpoint_dir(captures.sparkSession)
    # Dealing out by range reads its input twice; the archives are read once.
    return (captures.checkpoint().repartitionByRange("url_key", "captured_at", "archive", "offset")
            .mapInArrow(merged, f"{CAPTURE}, run_order long"))
