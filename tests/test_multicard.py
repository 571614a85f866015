"""The multi-card fold against a direct replay of the rule in plain Python."""

import math

from cardsentry.config import ScaleConfig
from cardsentry.operators.multicard import multi_card_distance
from cardsentry.sources import tables


def replay(rows, kmh=900.0, keep=5):
    def km(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371 * math.atan2(math.sqrt(x), math.sqrt(1 - x))

    hist, out = {}, []
    for seq, user, card, t, lat, lon in rows:
        h = hist.setdefault(user, [])
        h.append((t, card, lat, lon))
        h.sort(key=lambda e: e[0])
        for e in h[:-1]:
            if e[1] == card or e[0] == t:
                continue
            dt = abs(t - e[0]) / 1e6
            if km(lat, lon, e[2], e[3]) / (dt / 3600) >= kmh:
                out.append((seq, e[1]))
                hist[user] = []
                break
        else:
            hist[user] = h[-keep:]
    return sorted(out)


def test_fold_matches_replay(spark, medium_dir):
    tx = tables.read_transactions(spark, medium_dir)
    src = (
        tx.dropDuplicates(["seq"]).filter("latitude is not null and longitude is not null")
        .selectExpr("seq", "user_id", "card_id", "unix_micros(ts) as t", "latitude", "longitude").orderBy("seq").collect()
    )
    expected = replay([tuple(r) for r in src])
    got = sorted((r.seq, r.card_id_2) for r in multi_card_distance(tx).collect())
    assert got == expected


def test_busy_users_in_parts_match_whole_ones(spark, medium_dir):
    tx = tables.read_transactions(spark, medium_dir)
    whole = sorted(map(tuple, multi_card_distance(tx).collect()))
    for rows in (40, 700):
        parts = multi_card_distance(tx, scale=ScaleConfig(hot_key_rows=60, chunk_rows=rows))
        assert sorted(map(tuple, parts.collect())) == whole


def test_a_history_reaches_over_many_parts(spark):
    # One far-off use long ago in event time stays the oldest of few entries; each part has one or two rows.
    rows = [(i, 1, 10, 3_600 * i, 50.0, 20.0) for i in range(60)] + [(60, 1, 11, 3_600 * 59 + 1, 40.0, 0.0), (61, 1, 10, 3_600 * 59 + 2, 50.0, 20.0)]
    tx = spark.createDataFrame(rows, "seq long, user_id long, card_id long, s long, latitude double, longitude double")
    tx = tx.selectExpr("*", "timestamp_seconds(s) AS ts")
    got = multi_card_distance(tx, scale=ScaleConfig(hot_key_rows=50, chunk_rows=1, sample_fraction=1.0)).collect()
    assert [(r.seq, r.card_id_2) for r in got] == replay([(q, u, c, s * 1_000_000, la, lo) for q, u, c, s, la, lo in rows]) == [(60, 10)]
