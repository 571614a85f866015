"""Benchmark decontamination: find and remove test items that leaked into a corpus.

The benchmark becomes a hash set of word windows, broadcast to all tasks.  A window of 13
words holds seven words that start at a multiple of seven, wherever it lies, so only every
seventh place of a document is looked up; where such an anchor is known, all windows around
it are compared as whole texts.  Documents never move: only one row per document and its
hits are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.text import words, unused_name

# A word is a run of ASCII letters and digits and of anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What lies between words of a text whose case has not been lowered.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW_WORDS = 13
# Words whose windows are built at once; bounds a task's memory for very long texts.
RUN_WORDS = 512
# Windows in one broadcast (about 100 bytes each); a larger benchmark is scanned in blocks.
MAX_BROADCAST_WINDOWS = 400_000
# A document counts as contaminated when at least one word in this many is hit.
HIT_SHARE = 20


def _window(tokens: Column, start: Column, length: int | Column) -> Column:
    return F.array_join(F.slice(tokens, start, length), " ")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: gram, n_gram (its words) and the sorted item ids.

    An item of fewer words is one window of its own length; one without words has none.
    Items without an id still hit, but are not named.
    """
    tokens = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text"), WORD).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    grams = tokens.where(F.size("w") > 0).select(
        "item",
        F.least(F.size("w"), F.lit(size)).alias("n_gram"),
        F.explode(F.transform(starts, lambda i: _window(F.col("w"), i, size))).alias("gram"),
    )
    return grams.groupBy("gram", "n_gram").agg(F.array_sort(F.collect_set("item")).alias("items"))


def _anchor_words(length: int) -> int:
    """Words of the anchors of a window: any window holds one that starts at a multiple of this number."""
    return (length + 1) // 2


def _anchors(windows: DataFrame) -> DataFrame:
    """(n, anchor): every run of anchor length in the windows of n words."""
    size = F.floor((F.col("n_gram") + 1) / 2).cast("int")
    w = F.split("gram", " ")
    runs = F.transform(F.sequence(F.lit(1), F.col("n_gram") - size + 1), lambda i: _window(w, i, size))
    return windows.select(F.col("n_gram").alias("n"), F.explode(runs).alias("anchor")).distinct()


def _stretches(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Every few words of each document, an anchor and the words of all windows around it.

    Each row has start, n (the windows' words), anchor and context; one more per document has
    a null anchor and, as n, its number of words.
    """
    longest = max(lengths, default=1)
    tokens = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text"), WORD).alias("w")
    )
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(RUN_WORDS)),
        lambda i: F.struct(i.alias("at"), F.slice("w", i + 1, RUN_WORDS + 2 * longest).alias("w")),
    )
    run = tokens.select("row", "doc_id", F.size("w").alias("n_words"), F.explode(runs).alias("run"))
    stretch = "struct<start:int,n:int,anchor:string,context:array<string>>"
    nothing = F.lit(None).cast("string")
    found = [F.when(F.col("run.at") == 0, F.array(F.struct(F.lit(0), F.col("n_words"), nothing, F.array(nothing)).cast(stretch)))]

    def around(at: Column, step: int, length: int) -> Column:
        first = F.greatest(at - step + 1, F.lit(0))
        context = F.slice("run.w", first + 1, at - first + length)
        return F.struct(F.col("run.at") + first, F.lit(length), _window(F.col("run.w"), at + 1, step), context).cast(stretch)

    def stretches(length: int) -> Column:
        step = _anchor_words(length)
        last = F.size("run.w") - step
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(step)), lambda at: around(at, step, length)))

    found += map(stretches, lengths)
    none = F.array().cast(f"array<{stretch}>")
    return run.select("row", "doc_id", F.inline(F.concat(*[F.coalesce(x, none) for x in found])))


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Windows (start, n, gram, items) found in documents, and a row with a null gram for each document."""
    near = _stretches(docs, lengths).join(F.broadcast(_anchors(windows).withColumn("known", F.lit(True))), ["n", "anchor"], "left")
    near = near.where(F.col("anchor").isNull() | F.col("known"))
    window = "struct<start:int,gram:string>"
    grams = F.transform(
        F.sequence(F.lit(0), F.size("context") - F.col("n")),
        lambda i: F.struct(F.col("start") + i, _window(F.col("context"), i + 1, F.col("n"))).cast(window),
    )
    none = F.array(F.struct(F.lit(0), F.lit(None).cast("string")).cast(window))
    whole = F.when(F.col("anchor").isNull(), none).when(F.size("context") >= F.col("n"), grams)
    found = near.select("row", "doc_id", "n", F.inline(whole))
    hits = found.join(F.broadcast(windows.select("gram", "items")), "gram", "left")
    return hits.where(F.col("gram").isNull() | F.col("items").isNotNull())


def contamination(docs: DataFrame, benchmark: DataFrame, max_windows: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """One row per document row: how much of it occurs in the benchmark.

    Returns doc_id, n_words, n_hit (words inside any benchmark window), items (sorted ids
    of the items that have one), spans (merged hit ranges as word positions [start, stop))
    and contaminated (at least one word in 20 is hit).  A null or wordless text has no
    words and is clean; repeated rows are judged one by one; an empty benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark)
    sizes = {r["n_gram"]: r["count"] for r in windows.groupBy("n_gram").count().collect()}  # 13 rows at most
    blocks = max(1, math.ceil(sum(sizes.values()) / max_windows))
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block)
        found = _hits(docs, part, sorted(sizes))
        found = found if block == 0 else found.where("gram IS NOT NULL")
        hits = found if hits is None else hits.unionByName(found)
    hit = F.col("gram").isNotNull()
    per_doc = hits.groupBy("row", "doc_id").agg(
        F.max(F.when(~hit, F.col("n"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(hit, F.struct("start", (F.col("start") + F.col("n")).alias("stop"))))).alias("raw"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        extends = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= span["start"])
        return F.when(extends, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    spans = F.aggregate("raw", F.array().cast("array<struct<start:int,stop:int>>"), merge)
    merged = per_doc.select("doc_id", "n_words", "items", spans.alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return merged.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))
    )


def remove_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The documents without those that the report calls contaminated; all columns stay."""
    return docs.join(report.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The documents with all hit words, and the separators before them, cut from the text."""
    spans = unused_name(docs, "spans")
    cuts = report.where("n_hit > 0").groupBy("doc_id").agg(F.first("spans").alias(spans))
    pieces = F.regexp_extract_all("text", F.lit(f"{GAP}*[^{GAP[1:]}+|{GAP}+"), F.lit(0))
    clean = F.filter(
        pieces, lambda piece, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["stop"]))
    )
    joined = docs.join(cuts, "doc_id", "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.array_join(clean, ""))
    return joined.withColumn("text", text).select(*docs.columns)
