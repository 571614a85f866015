"""Reference SQL (DuckDB dialect) for profile, validation and monitoring views.

Row-by-row statements over the raw tables (views ``txn_history``, ``card_export``);
tests compare the Spark operators with them.
"""

from cardsentry.operators.rules_sql import CARDS_CTE, TX_CTE

ENRICH_WITH_PROFILE_SQL = (
    f"WITH {TX_CTE}, {CARDS_CTE} SELECT t.*, c.avg_value, c.last_transaction_time "
    "FROM tx t LEFT JOIN cards c USING (card_id)"
)

LABELLED_TIMELINE_SQL = (
    f"WITH {TX_CTE} SELECT seq, card_id, ts, value, CAST(CASE WHEN anomaly THEN 1 ELSE 0 END AS INTEGER) AS status, "
    "CASE WHEN anomaly THEN anomaly_type END AS anomaly_type FROM tx"
)

LIMIT_TIMELINE_SQL = f"WITH {TX_CTE} SELECT card_id, seq, ts, available_limit FROM tx WHERE available_limit IS NOT NULL"

LOCATION_CENTROID_SQL = (
    f"WITH {TX_CTE} SELECT card_id, count(*) AS points, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon "
    "FROM tx WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY card_id"
)

LOCATION_DENSITY_SQL = (
    f"WITH {TX_CTE} SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, "
    "CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon, count(*) AS n, count(DISTINCT card_id) AS cards "
    "FROM tx WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"
)

HOURLY_FREQUENCY_SQL = (
    f"WITH {TX_CTE}, h AS (SELECT card_id, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour FROM tx) "
    "SELECT c.card_id, g.hour, count(h.hour) AS n FROM (SELECT DISTINCT card_id FROM tx) c "
    "CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) g "
    "LEFT JOIN h ON h.card_id = c.card_id AND h.hour = g.hour GROUP BY ALL"
)

ORPHAN_TRANSACTIONS_SQL = (
    f"WITH {TX_CTE} SELECT card_id, count(*) AS transactions, count(DISTINCT user_id) AS users, min(ts) AS first_ts, "
    "max(ts) AS last_ts, sum(value) AS total_value FROM tx WHERE card_id NOT IN (SELECT card_id FROM card_export) "
    "GROUP BY card_id"
)

CARD_SNAPSHOT_SQL = (
    f"WITH {TX_CTE}, {CARDS_CTE}, a AS (SELECT card_id, count(*) AS k, arg_max_null(latitude, seq) AS lat, "
    "arg_max_null(longitude, seq) AS lon, arg_max_null(ts, seq) AS ts, arg_max_null(available_limit, seq) AS lim FROM tx GROUP BY card_id) "
    "SELECT c.card_id, c.user_id, c.avg_value, c.std_dev, c.credit_limit, "
    "CASE WHEN a.k IS NULL THEN c.available_limit ELSE a.lim END AS available_limit, "
    "CASE WHEN a.k IS NULL THEN c.last_lat ELSE a.lat END AS last_lat, "
    "CASE WHEN a.k IS NULL THEN c.last_lon ELSE a.lon END AS last_lon, "
    "CASE WHEN a.k IS NULL THEN c.last_transaction_time ELSE a.ts END AS last_transaction_time, "
    "CASE WHEN a.k IS NULL THEN c.transaction_count ELSE coalesce(c.transaction_count, 0) + a.k END AS transaction_count "
    "FROM cards c LEFT JOIN a USING (card_id)"
)

CARD_STATUS_SQL = (
    f"WITH {CARDS_CTE}, d AS (SELECT card_id, (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - "
    "coalesce(epoch_us(last_transaction_time), 0)) / 86400000000.0 AS days_idle, available_limit FROM cards) "
    "SELECT card_id, days_idle, days_idle >= 30 AS dormant, coalesce(available_limit < 0, false) AS overdrawn FROM d"
)

TIME_EXTENT_SQL = (
    f"WITH {TX_CTE}, a AS (SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts FROM tx GROUP BY card_id) "
    "SELECT card_id, first_ts, last_ts, 0.05 * (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS pad_seconds, "
    "make_timestamp(CAST(floor(epoch_us(first_ts) - 0.05 * (epoch_us(last_ts) - epoch_us(first_ts))) AS BIGINT))::TIMESTAMPTZ AS lower_bound, "
    "make_timestamp(CAST(floor(epoch_us(last_ts) + 0.05 * (epoch_us(last_ts) - epoch_us(first_ts))) AS BIGINT))::TIMESTAMPTZ AS upper_bound, "
    "CAST(first_ts AT TIME ZONE 'UTC' AS DATE) <> CAST(last_ts AT TIME ZONE 'UTC' AS DATE) AS multiple_days FROM a"
)
