"""Typing of the text-valued card and user exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.numbers import epoch_seconds_to_ts, strict_double, strict_long

_DOUBLE_FIELDS = ("avg_value", "std_dev", "credit_limit", "available_limit", "last_lat", "last_lon")


def load_cards(card_export: DataFrame) -> DataFrame:
    """Card table from the export: every numeric text field typed strictly, NULL when unreadable.

    No default replaces a NULL here: a missing last activity time must not make a card
    look dormant to the burst rule.
    """
    return card_export.select(
        F.col("card_id"),
        strict_long(F.col("user_id")).alias("user_id"),
        *[strict_double(F.col(c)).alias(c) for c in _DOUBLE_FIELDS],
        epoch_seconds_to_ts(strict_double(F.col("last_transaction_time"))).alias("last_transaction_time"),
        strict_long(F.col("transaction_count")).alias("transaction_count"),
    )


def decode_card_list(text: Column) -> Column:
    """A JSON array of integers as array<bigint> in written order, repeats kept.

    NULL when the text is NULL, not valid JSON, not an array, or holds anything but
    integers (a null element included); '[]' gives an empty array.
    """
    v = F.try_parse_json(text)
    elements = F.try_variant_get(v, "$", "array<variant>")
    all_ints = F.forall(elements, lambda x: F.schema_of_variant(x) == F.lit("BIGINT"))
    whole = text.rlike(r"^\s*\[[-\s\d,]*\]\s*$")  # the parser ignores what follows a value
    return F.when(whole & v.isNotNull() & elements.isNotNull() & all_ints, F.try_variant_get(v, "$", "array<bigint>"))


def load_users(user_export: DataFrame) -> DataFrame:
    """User table: the card list decoded in written order (repeats kept), positions typed."""
    return user_export.select(
        F.col("user_id"),
        decode_card_list(F.col("cards")).alias("cards"),
        strict_double(F.col("last_lat")).alias("last_lat"),
        strict_double(F.col("last_lon")).alias("last_lon"),
    )
