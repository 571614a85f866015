"""Best-fit packing of tokenised documents into fixed-length training sequences.

Tokenising runs where the documents lie.  Packing only needs to know how many pieces of
each length there are, at most 2048 numbers: for each sequence a bitset over reachable
sums finds the combination of available lengths that leaves the least slack, and the
combination is used as often as the pieces last.  Each piece then looks up its place by
its length and its number among the pieces of that length.  Tokenising tasks number their own
pieces, so that ids need not be shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

CAPACITY = 2048
END_ID = 0
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Without adjacent white space the look-ahead never matters, and the pattern is faster without it.
SIMPLE_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
ADJACENT_SPACE = re.compile(r"\s\s")
# A text is encoded in stretches of about this many characters.
STRETCH = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long, task int, nth long"
NAMES = [column.split()[0] for column in PIECES.split(", ")]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int32(), pa.int64()]
TEXTS_AT_ONCE = 200
# The vocabulary's one token that stands for a whole string in a text.
MARK, MARK_ID = "<|endoftext|>", 50256
# Rows of the seating plan (by task and length) that may be sent to all executors; a longer one is joined by a shuffle.
MOST_PLACES = 1_000_000


def load_encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The byte-level vocabulary of a file with one base64 token and its id per line.

    The second encoding is the faster one for texts without adjacent white space.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(path)
    full, simple = (tiktoken.Encoding(name, pat_str=x, mergeable_ranks=ranks, special_tokens={}) for x in (SPLIT, SIMPLE_SPLIT))
    return full, simple


def encode(encodings: tuple[tiktoken.Encoding, tiktoken.Encoding], text: str) -> np.ndarray:
    """Token ids of a whole text, in which the end mark is one token."""
    if MARK not in text:
        return encode_ordinary(encodings, text)
    ids = [x for part in text.split(MARK) for x in (encode_ordinary(encodings, part), np.array([MARK_ID], "<u4"))]
    return np.concatenate(ids[:-1])


def encode_ordinary(encodings: tuple[tiktoken.Encoding, tiktoken.Encoding], text: str) -> np.ndarray:
    """Token ids of a text without marks.

    Long texts are cut before a space that stands between two other characters, where the
    split pattern always starts a new token.
    """
    encoding = encodings[0 if ADJACENT_SPACE.search(text) else 1]
    ids, start = [], 0
    while len(text) - start > STRETCH:
        cut = start + STRETCH
        while True:
            cut = text.find(" ", cut)
            if cut < 0 or cut + 1 == len(text) or not (text[cut - 1].isspace() or text[cut + 1].isspace()):
                break
            cut += 1
        if cut < 0 or cut + 1 == len(text):
            break
        ids.append(encoding.encode_ordinary(text[start:cut]))
        start = cut
    ids.append(encoding.encode_ordinary(text[start:]))
    return np.concatenate([np.asarray(x, dtype="<u4") for x in ids])


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a shorter first one if any is left."""
    first = n % capacity
    return [first] * (first > 0) + [capacity] * (n // capacity)


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length, ids and their CRC-32.

    ``nth`` numbers the pieces of each length within their ``task``.  A document is its ids and then id 0, so a null or empty text is one id long.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings, task, met = load_encodings(vocabulary), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids, start = np.append(encode(encodings, text), np.uint32(END_ID)).astype("<u4"), 0
                    for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                        own = ids[start : start + length]
                        rows.append((doc_id, piece, start, length, own.astype("int32"), zlib.crc32(own.tobytes()), task, met[length]))
                        met[length] += 1
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], NAMES)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths to put in one sequence, with how many of each: the longest one left, and what fills best beside it.

    Bit s of a bitset says whether some choice of the lengths so far sums to s.
    """
    longest = max(counts)
    room, left = capacity - longest, {**counts, longest: counts[longest] - 1}
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(left, reverse=True):
        if length > room or not left[length]:
            continue
        before, copies, step = reached, min(left[length], room // length), 1
        while copies > 0:  # one, two, four, ... copies at once
            take = min(step, copies)
            reached |= (reached << (take * length)) & mask
            copies, step = copies - take, step * 2
        steps.append((length, before))
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Runs of equal sequences: which pieces of each length go where.

    One row per run and length: pieces number ``rank`` and on, ``copies`` per sequence,
    fill the sequences from ``sequence`` on, starting at ``offset``.
    """
    counts, taken, rows, sequence = {k: v for k, v in counts.items() if v}, {}, [], 0
    while counts:
        used = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            rows.append((length, taken.get(length, 0), n, sequence, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += length * n
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"])
    return plan.sort_values(["length", "rank"], ignore_index=True)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """All documents, tokenised and packed: doc_id, piece, start, length, ids, ids_crc32, sequence_id and offset.

    Each sequence holds at most ``capacity`` ids without gaps.  Repeated rows are packed
    like any others; an empty table gives an empty result.
    """
    pieces = stored(tokenize(docs, vocabulary, capacity), "pieces")
    met = stored(pieces.groupBy("task", "length").count(), "piece-counts")
    lengths = met.groupBy("length").agg(F.sum("count").alias("n")).collect()  # capacity rows at most
    plan = plan_sequences({r["length"]: r["n"] for r in lengths}, capacity)
    plan["until"] = plan.groupby("length")["rank"].shift(-1).fillna(2**62).astype("int64")
    runs = docs.sparkSession.createDataFrame(
        plan[["length", "rank", "until", "copies", "sequence", "offset"]], "length long, rank long, until long, copies long, sequence long, at long"
    )
    # Each task's pieces of a length follow those of the tasks before it.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = met.select("task", "length", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    places = stored(
        first.join(F.broadcast(runs), "length").where("rank < first + count AND until > first")
        .select("task", "length", (F.col("rank") - F.col("first")).alias("begin"), (F.col("until") - F.col("first")).alias("end"), "copies", "sequence", "at"),
        "places",
    )
    places = F.broadcast(places) if places.count() <= MOST_PLACES else places
    seated = pieces.join(places, ["task", "length"]).where("nth >= begin AND nth < end")
    nth = F.col("nth") - F.col("begin")
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return seated.select(
        *kept, (F.col("sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"), (F.col("at") + nth % F.col("copies") * F.col("length")).alias("offset")
    )
