"""Several runs on new transactions give the alarms of one run over all of them."""

from pyspark.sql import functions as F

from cardsentry.plans.detection import detect_alarms
from cardsentry.plans.incremental import detect_new
from cardsentry.schemas import ALARM_COLUMNS, CARD_EXPORT
from cardsentry.sources import profiles, tables
from tests.helpers import assert_same_rows


def test_runs_add_up_to_one_detection(spark, small_dir, tmp_path):
    history, recent = tables.read_transactions(spark, small_dir), tables.read_recent_transactions(spark, small_dir)
    exports, out = tables.read_card_export(spark, small_dir), str(tmp_path)
    middle = recent.agg(F.percentile_approx("seq", 0.5)).first()[0]
    added = [
        detect_new(history, "history", exports, out),
        detect_new(recent.where(F.col("seq") <= middle), "recent", exports, out),
        detect_new(recent, "recent", exports, out),
    ]
    assert detect_new(recent, "recent", exports, out).isEmpty()
    # One table with both: later transactions follow all earlier ones.
    shift = 10**12
    later = recent.withColumns({"seq": F.col("seq") + shift, "anomaly": F.lit(None).cast("boolean"), "anomaly_type": F.lit(None).cast("string")})
    whole = detect_alarms(history.unionByName(later), profiles.load_cards(exports))
    found = added[0].unionByName(added[1]).unionByName(added[2])
    seq = F.when(F.col("source") == "recent", F.col("seq") + shift).otherwise(F.col("seq"))
    assert_same_rows(found.withColumn("seq", seq).select(*ALARM_COLUMNS), whole.toPandas())


def test_a_window_completed_later_raises_an_alarm_for_an_older_transaction(spark, tmp_path):
    def landed(first, n):
        hour = F.timestamp_seconds((F.col("id") + first) * 3600)
        value = F.when(F.col("id") + first == 5, 5000.0).otherwise(200.0)
        columns = {"ts": hour, "value": value, "card_id": F.lit(1).cast("bigint"), "user_id": F.lit(1).cast("bigint")}
        place = {c: F.lit(1.0) for c in ("latitude", "longitude", "available_limit")}
        return spark.range(n).withColumns({**columns, **place}).withColumnRenamed("id", "seq")

    cards = spark.createDataFrame([(1, "1", "100", *[None] * 7)], CARD_EXPORT)
    assert detect_new(landed(0, 19), "old", cards, str(tmp_path)).isEmpty()
    found = detect_new(landed(19, 1), "new", cards, str(tmp_path)).collect()
    assert [(r["source"], r["seq"], r["alarm_type"], r["average"]) for r in found] == [("old", 5, "TransactionTenTimesTheAverage", 100.0)]
