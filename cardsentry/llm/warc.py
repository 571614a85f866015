"""WARC archives: write pages as capture records, read them back, and merge their indexes.

Spark's text writer makes the archives: a record is its header lines, an empty line and
the payload, and the separator between two texts is the empty lines that end a record.
Each archive lists its captures sorted by URL key and time, so the index over all of them
is a k-way merge, done apart for disjoint ranges of the key.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.plans.workspace import new_run_dir, stored

ship_with_functions(__name__)

END = "\r\n"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Smaller payloads are stored again rather than referred to.
SMALLEST_REVISIT = 100
# Payload bytes in one archive, and captures merged by one task.
ARCHIVE_BYTES = 32 << 20
MERGED_CAPTURES = 100_000
CAPTURES = (
    "page_id long, url string, url_key string, captured_at string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record int"
)


def url_key(url: Column) -> Column:
    """The URL with its host's labels reversed, so that a site's pages sort together."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(bare, r"^[^/?:]*", ""))


def _record() -> Column:
    """A page's record without the empty lines that end it."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))

    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    header = F.concat(
        F.lit(VERSION + END),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.when(F.col("url").isNull(), F.lit("")).otherwise(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("X-Payload-Length", F.col("bytes")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        )).otherwise(F.lit("")),
        line("Content-Length", F.octet_length(body)),
    )
    return F.concat(header, F.lit(END), body).alias("value")


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write one record per row of (page_id, url, html) into compressed archives under ``path``.

    A null html is an empty payload.  Of equal payloads of at least 100 bytes only that of
    the smallest page_id is stored; the others are revisit records that refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    # A page_id may be missing, or come again with another payload.
    row_key = F.concat_ws("/", F.col("page_id").cast("string"), F.sha2(payload, 256)).alias("row_key")
    seen = stored(
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes")),
        "payloads",
    )
    repeated = seen.where(F.col("bytes") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated-payloads")
    known = seen.join(repeated, "digest", "left").select(
        F.concat_ws("/", F.col("page_id").cast("string"), "digest").alias("row_key"),
        "digest",
        "bytes",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"),
    )
    total = known.agg(F.sum("bytes")).first()[0] or 0
    rows = pages.select(row_key, "page_id", "url", payload.alias("payload"), F.lit(captured_at).alias("captured_at"))
    # Both sides are dealt as the archives need them, so the payloads move once.
    archives = total // ARCHIVE_BYTES + 1
    about = known.dropDuplicates(["row_key"]).repartition(archives, "row_key")
    runs = rows.repartition(archives, "row_key").join(about, "row_key").sortWithinPartitions(url_key(F.col("url")), "page_id")
    runs.select(_record()).write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of one archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not at the start of a record")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode()
        content = stream.read(int(headers["content-length"]))
        if len(content) != int(headers["content-length"]):
            raise ValueError("the last record is cut short")
        yield headers, content


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; digests of stored payloads are computed from what was read."""

    def page(name: str) -> int | None:
        digits = name.removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for i, (h, content) in enumerate(parse_archive(data)):
                    kept = h["warc-type"] == "response"
                    rows.append({
                        "page_id": page(h["warc-record-id"]), "url": h.get("warc-target-uri"), "captured_at": h["warc-date"],
                        "payload_bytes": len(content) if kept else int(h["x-payload-length"]),
                        "payload_digest": hashlib.sha256(content).hexdigest() if kept else h["warc-payload-digest"].partition(":")[2],
                        "record_type": h["warc-type"], "refers_to": None if kept else page(h["warc-refers-to"]),
                        "archive": name.rpartition("/")[2], "record": i,
                    })
                # As objects, large ids don't pass through floats.
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURES.split(", ") if not c.startswith("url_key")], dtype=object)
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    schema = CAPTURES.replace("url_key string, ", "")
    return archives.mapInPandas(parse, schema).withColumn("url_key", url_key(F.col("url")))


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the root's winner comes next."""

    def __init__(self, runs: Sequence[Sequence], key: Callable):
        self.runs, self.key, self.next = runs, key, [0] * len(runs)
        self.size = max(1, len(runs))
        self.losers = [-1] * self.size
        self.heads = [self._head(i) for i in range(len(runs))]
        self.winner = self._build(1) if runs else -1

    def _head(self, run: int) -> tuple:
        at = self.next[run]
        return (0, self.key(self.runs[run][at]), run) if at < len(self.runs[run]) else (1, (), run)

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._build(2 * node), self._build(2 * node + 1)
        if self.heads[b] < self.heads[a]:
            a, b = b, a
        self.losers[node] = b
        return a

    def __iter__(self) -> Iterator:
        while self.winner >= 0 and self.heads[self.winner][0] == 0:
            run = self.winner
            yield self.runs[run][self.next[run]]
            self.next[run] += 1
            self.heads[run] = self._head(run)
            node = (run + self.size) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[run]:
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_indexes(captures: DataFrame) -> DataFrame:
    """All captures in order of (url_key, captured_at, page_id), as index_part and index_place.

    Every part holds one range of the key, merged from the sorted runs of the archives; a
    very common key is spread over several parts by time and page.
    """
    columns = captures.columns

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=columns)])
        for name in ("page_id", "refers_to"):
            rows[name] = pd.Series([None if x is None else int(x) for x in rows[name]], rows.index, dtype=object)
        keys = ["url_key", "captured_at", "page_id"]
        runs = [list(run.sort_values("record").itertuples(index=False)) for _, run in rows.groupby("archive")]
        order = [columns.index(k) for k in keys]
        merged = LoserTree(runs, lambda row: tuple((row[i] is None or row[i] != row[i], row[i]) for i in order))
        result = pd.DataFrame(list(merged), columns=columns, dtype=object)
        result["index_place"] = range(len(result))
        yield result.astype({"page_id": "Int64", "refers_to": "Int64"})

    parts = captures.count() // MERGED_CAPTURES + 1
    ranges = captures.repartitionByRange(parts, "url_key", "captured_at", "page_id")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in captures.schema)
    # A column of numbers and nulls would reach pandas as floats, which round large ids.
    texts = ranges.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return texts.mapInPandas(merge, f"{fields}, index_place long").withColumn("index_part", F.spark_partition_id())


def archive_pages(pages: DataFrame, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write the pages' archives to the shared folder, read them back and merge their indexes."""
    path = new_run_dir(pages.sparkSession, "warc")
    write_archives(pages, path, captured_at)
    return merge_indexes(stored(read_archives(pages.sparkSession, path), "captures"))
