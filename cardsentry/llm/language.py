"""Language identification by how likely each language is to have written a text.

Every language gets probabilities for the pieces of a fixed public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, computed by a forward pass, so
no single segmentation has to be right.  A text's score adds up its words.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions

ship_with_functions(__name__)

UNDETERMINED = "und"
# Labelled documents to learn from, spread over the corpus by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
SMOOTHING = 0.1
TEXTS_AT_ONCE = 500
SPACE = "▁"
LONGEST_WORD = 32
LETTERS = re.compile(r"[^\W\d_]+")
# Probabilities are raised by this factor for every character, so that long words don't vanish in rounding.
LIFT = 1e5
# Words scored together, and words whose scores a task remembers; the memory is emptied when it is full.
WORDS_AT_ONCE = 10_000
REMEMBERED_WORDS = 150_000


def load_pieces(vocabulary: str) -> list[str]:
    """Pieces of a SentencePiece model that can occur in a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [p for p in map(model.id_to_piece, ids) if SPACE not in p[1:]]


def split_words(text: str) -> list[str]:
    """Runs of letters in lower case; a run of more than 32 letters is cut into words of 32."""
    words = LETTERS.findall(text.lower())
    if any(len(word) > LONGEST_WORD for word in words):
        words = [word[i : i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]
    return words


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _hashes(codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hashes of the substrings of that length that end at each place."""
    own = codes.astype("uint64") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    rolled = np.zeros(len(codes), "uint64")
    for length in range(1, longest + 1):
        rolled = np.concatenate([rolled[:1] * np.uint64(0), rolled[:-1]]) * np.uint64(0xD6E8FEB86659FD93) + own
        yield length, rolled


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PieceModel:
    """Piece probabilities of some languages, and the scores of words under them."""

    def __init__(self, pieces: list[str], languages: list[str], counts: dict[tuple[str, str], float]):
        self.languages = languages
        row, column = {p: i for i, p in enumerate(pieces)}, {x: i for i, x in enumerate(languages)}
        table = np.full((len(pieces), len(languages)), SMOOTHING)
        for (language, piece), n in counts.items():
            table[row[piece], column[language]] += n
        table /= table.sum(axis=0)
        # Two more rows: no such piece, and a character outside the vocabulary.
        self.table = np.vstack([table, np.zeros(len(languages)), np.full(len(languages), table.min(initial=1))])
        self.lookup = {}
        self.longest = max(map(len, pieces), default=1)
        for length in range(1, self.longest + 1):
            own = [p for p in pieces if len(p) == length]
            ends = _codes("".join(own))
            hashed = next((h for n, h in _hashes(ends, length) if n == length))[length - 1 :: length]
            order = np.argsort(hashed)
            self.lookup[length] = hashed[order], np.array([row[p] for p in own], "int32")[order]
        self.forget()

    def forget(self) -> None:
        """Free the remembered words."""
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def _rows(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length, the table rows of the pieces of that length that end at each character."""
        found = []
        for length, hashed in _hashes(codes, self.longest):
            keys, rows = self.lookup[length]
            missing = len(self.table) - (1 if length == 1 else 2)
            if not len(keys):
                found.append(np.full(len(codes), missing, "int32"))
                continue
            at = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            found.append(np.where(keys[at] == hashed, rows[at], missing))
        return found

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, summed over all its segmentations.

        The forward pass takes all words a character further at a time.
        """
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) + 1 for i in order])
        rows = self._rows(_codes("".join(SPACE + words[i] for i in order)))
        starts = np.concatenate([[0], sizes[:-1]]).cumsum()
        ways, result = [np.ones((len(words), len(self.languages)))], np.empty((len(words), len(self.languages)))
        for end in range(1, sizes.max(initial=0) + 1):
            active = int(np.searchsorted(-sizes, -end, "right"))
            place = starts[:active] + end - 1
            total = np.zeros((active, len(self.languages)))
            for length in range(1, len(ways) + 1):
                total += ways[-length][:active] * (self.table[rows[length - 1][place]] * LIFT**length)
            ways = [*ways, total][-self.longest :]
            longer = int(np.searchsorted(-sizes, -end, "left"))
            result[np.array(order[longer:active], dtype=int)] = np.log(total[longer:]) - end * math.log(LIFT)
        return result

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability among those known."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        split = [split_words(text) for text in texts]
        if fresh := [word for word in set().union(*split) if word not in self.known]:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            parts = (fresh[at : at + WORDS_AT_ONCE] for at in range(0, len(fresh), WORDS_AT_ONCE))
            self.scores = np.vstack([self.scores, *map(self.score_words, parts)])
        found = []
        for words in split:
            if not any(c.isalpha() for word in words for c in word):
                found.append((UNDETERMINED, 0.0))
                continue
            score = self.scores[[self.known[word] for word in words]].sum(axis=0)
            odds = np.exp(score - score.max())
            best = int(odds.argmax())
            found.append((self.languages[best], float(odds[best] / odds.sum())))
        return found


def train(labelled: DataFrame, vocabulary: str, limit: int = TRAINING_DOCUMENTS) -> PieceModel:
    """Learn piece probabilities from (doc_id, text, lang) rows; rows without text or lang teach nothing.

    Of more than about ``limit`` rows, a fixed share is used, chosen by a hash of doc_id.
    Only piece counts, at most one per language and piece, reach the driver.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, limit / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set(load_pieces(vocabulary))
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                pieces: Counter[str] = Counter()
                for word, n in Counter(word for text in texts for word in split_words(text)).items():
                    for piece in model.encode(word, out_type=str):
                        pieces[piece] += n
                found = [(lang, p, float(n)) for p, n in pieces.items() if p in known]
                yield pd.DataFrame(found, columns=["lang", "piece", "n"])

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, piece string, n double")
    counts = {(r["lang"], r["piece"]): r["n"] for r in counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()}
    return PieceModel(load_pieces(vocabulary), sorted({lang for lang, _ in counts}), counts)


def predictor(spark: SparkSession, model: PieceModel) -> Callable[[Column], Column]:
    """A function of a text column that gives struct(lang_pred, score)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            found = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                found += shared.value.classify(texts.iloc[at : at + TEXTS_AT_ONCE].tolist())
            yield pd.DataFrame(found, columns=["lang_pred", "score"])
        shared.value.forget()  # the process outlives its task

    once = predict.asNondeterministic()  # so that Spark never runs it twice for one row
    return lambda text: once(F.coalesce(text, F.lit("")))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, lang_pred and score of every row, from the whole text alone.

    Null texts and texts without letters are ``und`` with score 0, as is every text when
    nothing was learned.
    """
    found = docs.select("doc_id", predictor(docs.sparkSession, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
