"""cardsentry: anomaly detection and monitoring for payment-card transactions on Spark.

The package turns a card-transaction history (or a live feed of JSON messages) into
alarms such as negative amounts, exhausted limits, rapid repeats, PIN avoidance,
impossible travel and bursts on dormant cards, and keeps card and user profiles and
monitoring views current.  Every job is a DataFrame plan; see README.md.
"""

from cardsentry.config import RuleConfig, ScaleConfig

__all__ = ["RuleConfig", "ScaleConfig"]
