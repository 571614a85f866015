"""The corpus operators applied to the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (
    conversations,
    decontamination,
    html,
    language,
    multiindex,
    packing,
    secrets,
    sharding,
    similarity,
    topk,
    warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and a digest of the items it holds."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never learned from, on which accuracy can be measured."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = language.train(docs.where(~held_out), language.default_vocabulary())
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest doc_id."""
    return similarity.similar_documents(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_table(spark, data_dir, "documents"), vocabulary).drop("ids")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged capture index of all pages, after writing their archives and reading them back."""
    found = warc.archive_pages(_table(spark, data_dir, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, as chat-template text."""
    return conversations.format_conversations(_table(spark, data_dir, "conversations"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, a digest of them, and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in secrets.KINDS])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")

    known = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty vectors with the largest inner product for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return multiindex.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' places in 24 shards of near-equal bytes."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
