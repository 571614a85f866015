"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir), works on all that its predecessor kept and
returns the columns of documents; the last one returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import decontamination, language, packing, secrets, similarity
from cardsentry.llm.text import unused_name
from cardsentry.plans.workspace import stored

# Probability from which an identified language replaces a given one.
SURE = 0.99


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letters, and write the identified language into lang.

    A given lang stays where the model is unsure, or never learned that language.  Where no
    document has a lang to learn from, a missing one becomes ``und``.
    """
    model = language.train(docs, language.default_vocabulary())
    written = docs.where(language.has_letters(F.col("text")))
    name = unused_name(docs, "found")
    found = written.withColumn(name, language.predictor(spark, model)(F.col("text")))
    sure = (F.col(name)["score"] >= SURE) & F.col("lang").isin(model.languages)
    lang = F.when(F.col("lang").isNull() | sure, F.col(name)["lang_pred"]).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of linked documents, keep the one with the smallest doc_id."""
    return similarity.one_of_each(docs, similarity.similar_documents(docs))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more occurs in the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_documents(docs, decontamination.contamination(docs, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    return secrets.redact(docs, secrets.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next starts."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
