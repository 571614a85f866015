"""Read the landed tables with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry import schemas

_TABLE_SCHEMAS = {
    "txn_history": schemas.TXN_HISTORY,
    "txn_recent": schemas.TXN_RECENT,
    "txn_feed": schemas.TXN_FEED,
    "card_export": schemas.CARD_EXPORT,
    "user_export": schemas.USER_EXPORT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction history; the same seq may land more than once."""
    return read_table(spark, data_dir, "txn_history")


def read_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions landed after the history; the same seq may land more than once."""
    return read_table(spark, data_dir, "txn_recent")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def read_card_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_export")


def read_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_export")


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """Each seq once.  Copies are identical rows, so any one of them may stand for all.

    The de-duplication aggregates partially before its shuffle, so even a seq copied
    very many times shrinks to one row per input split before it moves.
    """
    return tx.dropDuplicates(["seq"])
