"""Column expressions shared by the operators (all JVM-side built-ins)."""
from cardsentry.functions.numbers import strict_double, strict_long, epoch_seconds_to_ts
from cardsentry.functions.time import seconds_between, epoch_seconds

__all__ = [
    "strict_double",
    "strict_long",
    "epoch_seconds_to_ts",
    "seconds_between",
    "epoch_seconds",
]
