"""Learned detectors: held-out quality, and tables with nothing to learn from."""

import pytest
from cardsentry.plans import jobs
from cardsentry.sources import tables


def test_scores_rank_labelled_anomalies_first(spark, medium_dir):
    labels = tables.read_transactions(spark, medium_dir).where("anomaly IS NOT NULL").select("seq", "anomaly").distinct()
    scored = jobs.anomaly_label_classifier(spark, medium_dir).join(labels, "seq").toPandas()
    assert (scored["seq"] % 5 == 0).all()
    ranks = scored["score"].rank()
    hits = scored["anomaly"].astype(bool)
    auc = (ranks[hits].sum() - hits.sum() * (hits.sum() + 1) / 2) / (hits.sum() * (~hits).sum())
    assert auc > 0.9


class Enough(Exception):
    """Ends a classifier once its training rows are known."""
