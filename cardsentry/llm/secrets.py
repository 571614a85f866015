"""Secret scanning: known credential formats, and strings too random to be text.

Three patterns find assignments, access keys and hex keys.  Beyond them, every long run of
key characters gets a battery of randomness tests over the symbols of its inferred
encoding.  A run is a discovery when nothing speaks against uniform symbols (chi-squared,
runs and serial correlation) and words, names and numbers would hardly ever spell it, which
includes how rarely they keep to the few symbols of its encoding.  Short runs often look random by chance, so the false-discovery rate is
controlled within each class of lengths, over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, exp, log, log10, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.llm.text import unused_name
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
# Encodings in the order they are tried: name, what a run must look like, symbols.
ENCODINGS = (
    ("hex", re.compile(r"[0-9a-f]+"), "0123456789abcdef"),
    ("upper-case hex", re.compile(r"[0-9A-F]+"), "0123456789ABCDEF"),
    ("base32", re.compile(r"[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("lower", re.compile(r"[a-z0-9]+"), "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("upper", re.compile(r"[A-Z0-9]+"), "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base64", re.compile(r"[A-Za-z0-9+/_-]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# Text as a chain of lower-case letters, capitals, digits and marks: how often each kind follows
# each, and the shares of the symbols within a kind (letters a to z in percent of English text).
TEXT_KINDS = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
FOLLOWS = np.log([[0.86, 0.04, 0.04, 0.06], [0.40, 0.50, 0.05, 0.05], [0.06, 0.04, 0.80, 0.10], [0.45, 0.20, 0.30, 0.05]])
LETTER_SHARES = np.array(
    [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.15, 2.0, 0.07]
)
WITHIN_KIND = np.log(np.concatenate([LETTER_SHARES / LETTER_SHARES.sum()] * 2 + [np.full(10, 1 / 10), np.full(4, 1 / 4)]))
KIND_OF = np.repeat(np.arange(4), [len(kind) for kind in TEXT_KINDS])
PLACE = {symbol: i for i, symbol in enumerate("".join(TEXT_KINDS))}
# A run of random symbols fails one of the three tests with this probability.
ALPHA = 0.001
FALSE_DISCOVERIES = 0.01
# p-values are counted by tenths of a power of ten, down to 1e-30.
BINS_PER_POWER, LOWEST_POWER = 10, 30


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def _text_chance(run: str, symbols: int) -> float:
    """Bound on the chance that text looks at least as much like a key of so many symbols as the run does.

    It is the run's probability as text over that as a random key.  In text, this ratio is
    below any p with a chance of p at most.
    """
    places = np.array([PLACE[c] for c in run])
    kinds = KIND_OF[places]
    as_text = WITHIN_KIND[places].sum() + FOLLOWS[kinds[:-1], kinds[1:]].sum() - log(len(TEXT_KINDS))
    as_key = -len(run) * log(symbols) - log(len(ENCODINGS))
    return exp(min(0.0, as_text - as_key))


def randomness(run: str) -> tuple[float, float] | None:
    """(p_random, p_text) of a run of key characters, or None if it holds no digit or only digits.

    p_random is the smallest p-value, times three, of the tests for uniform and independent
    symbols; p_text bounds the chance that text looks as much like a key in the run's encoding.
    """
    if not re.search(r"\d", run) or run.isdigit():
        return None
    symbols = next(alphabet for _, shape, alphabet in ENCODINGS if shape.fullmatch(run))
    x = np.array([symbols.index(c) for c in run.replace("-", "+").replace("_", "/")])
    n, k = len(x), len(symbols)
    counts = np.bincount(x, minlength=k)
    # Wilson-Hilferty turns the chi-squared statistic into a normal one.
    chi = (counts**2).sum() * k / n - n
    spread = 2 / (9 * (k - 1))
    p_chi = 0.5 * erfc(((chi / (k - 1)) ** (1 / 3) - 1 + spread) / sqrt(2 * spread))
    high = x >= k // 2
    changes = (high[1:] != high[:-1]).sum()
    p_runs = _two_sided((changes - (n - 1) / 2) / (sqrt(n - 1) / 2))
    centred = x - (k - 1) / 2
    serial = (centred[1:] * centred[:-1]).sum() / ((k * k - 1) / 12)
    p_serial = _two_sided(serial / sqrt(n - 1))
    return min(1.0, 3 * min(p_chi, p_runs, p_serial)), _text_chance(run, k)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the known formats, each kind leftmost and without overlaps."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), 2) for m in HEX.finditer(text)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known, runs = [], []
        for text in batch["text"]:
            spans = known_secrets(text)
            known.append([{"start": a, "stop": b, "kind": kind} for a, b, kind in spans])
            own, ahead, reached = [], sorted(spans), 0
            ahead.reverse()
            for m in CANDIDATE.finditer(text):
                while ahead and ahead[-1][0] < m.end():
                    reached = max(reached, ahead.pop()[1])
                tests = randomness(m[0]) if reached <= m.start() else None
                if tests and tests[0] > ALPHA:
                    power = min(LOWEST_POWER, -log10(max(tests[1], 1e-300)))
                    own.append({"start": m.start(), "stop": m.end(), "size": int(log(len(m[0]), 1.25)), "bin": int(power * BINS_PER_POWER)})
            runs.append(own)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "known": known, "runs": runs})


def _thresholds(scanned: DataFrame) -> dict[int, int]:
    """Per length class, the lowest bin that counts as a discovery (Benjamini-Hochberg on binned p-values)."""
    bins = scanned.select(F.explode("runs").alias("r")).groupBy("r.size", "r.bin").count().collect()  # 301 bins a class
    accepted = {}
    for size in {r["size"] for r in bins}:
        tested, found = sum(r["count"] for r in bins if r["size"] == size), 0
        for r in sorted((r for r in bins if r["size"] == size), key=lambda r: -r["bin"]):
            found += r["count"]
            if 10 ** (-r["bin"] / BINS_PER_POWER) * tested <= FALSE_DISCOVERIES * found:
                accepted[size] = r["bin"]
    return accepted


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id and spans (start, stop, kind) in order, in code points.

    ``kind`` indexes KINDS; stops are exclusive.  Spans of different known formats may
    overlap; random runs never overlap them.  Null and empty texts have no spans.
    """
    schema = (
        "doc_id long, known array<struct<start:int,stop:int,kind:int>>, "
        "runs array<struct<start:int,stop:int,size:int,bin:int>>"
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = stored(texts.mapInPandas(_scan, schema), "secret-runs")
    accepted = _thresholds(scanned)

    def is_discovery(run: Column) -> Column:
        found = F.lit(False)
        for size, lowest in sorted(accepted.items()):
            found = found | ((run["size"] == size) & (run["bin"] >= lowest))
        return found

    random = F.transform(
        F.filter("runs", is_discovery), lambda r: F.struct(r["start"].alias("start"), r["stop"].alias("stop"), F.lit(3).alias("kind"))
    )
    by_place = F.array_sort(
        F.transform(F.concat("known", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    )
    return scanned.select("doc_id", by_place.alias("spans"))


def redact(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every span replaced by a mark; n_chars, if there is one, follows the text.

    Overlapping spans become one mark.  Documents without spans stay as they are.  doc_id
    must be unique among the documents.
    """
    cuts = unused_name(docs, "spans")
    spans = found.where(F.size("spans") > 0).select("doc_id", F.col("spans").alias(cuts)).dropDuplicates(["doc_id"])
    joined = docs.join(spans, "doc_id", "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["text"], between, F.lit(mark))
        return F.struct(
            F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["stop"]).alias("at"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    text = F.when(F.col(cuts).isNull(), F.col("text")).otherwise(F.aggregate(cuts, start, cut, rest))
    clean = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(cuts).isNull(), F.col("n_chars")).otherwise(F.length("text"))
        clean = clean.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
