"""Reference SQL (DuckDB dialect) stating what each alarm rule returns.

These are independent, row-by-row formulations over the raw tables registered as
views ``txn_history`` and ``card_export``; tests compare the Spark operators with them.
They favour clarity over speed (the dormant rule is quadratic per card).
"""

# Distinct transactions and typed card profiles shared by the statements below.
TX_CTE = "tx AS (SELECT DISTINCT * FROM txn_history)"

NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUM}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _whole(col: str) -> str:
    return f"CASE WHEN ({_num(col)}) = floor({_num(col)}) THEN CAST({_num(col)} AS BIGINT) END"


CARDS_CTE = (
    "cards AS (SELECT card_id, "
    f"{_whole('user_id')} AS user_id, "
    f"{_num('avg_value')} AS avg_value, {_num('std_dev')} AS std_dev, "
    f"{_num('credit_limit')} AS credit_limit, {_num('available_limit')} AS available_limit, "
    f"{_num('last_lat')} AS last_lat, {_num('last_lon')} AS last_lon, "
    f"CAST(make_timestamp(CAST(round(({_num('last_transaction_time')}) * 1000000) AS BIGINT)) AS TIMESTAMPTZ) "
    "AS last_transaction_time, "
    f"{_whole('transaction_count')} AS transaction_count FROM card_export)"
)

SEQ_CTE = (
    "sq AS (SELECT *, epoch_us(ts) AS us, "
    "lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value, lag(seq) OVER w AS prev_seq, "
    "row_number() OVER w - 1 AS rn, count(*) OVER (PARTITION BY card_id) AS n "
    "FROM tx WINDOW w AS (PARTITION BY card_id ORDER BY seq))"
)

LOAD_CARDS_SQL = f"WITH {CARDS_CTE} SELECT * FROM cards"

NEGATIVE_TRANSACTIONS_SQL = f"WITH {TX_CTE} SELECT seq, card_id, ts AS alarm_time, value FROM tx WHERE value < 0"

VERY_HIGH_VALUE_SQL = f"WITH {TX_CTE} SELECT seq, card_id, ts AS alarm_time, value FROM tx WHERE value >= 10000"

LIMIT_EXCEEDED_SQL = (
    f"WITH {TX_CTE} SELECT seq, card_id, ts AS alarm_time, value, available_limit AS card_limit "
    "FROM tx WHERE available_limit <= 0.001"
)

RAPID_TRANSACTIONS_SQL = (
    f"WITH {TX_CTE}, {SEQ_CTE} SELECT seq, card_id, ts AS alarm_time, prev_ts AS previous_transaction_time, "
    "ts AS current_transaction_time FROM sq WHERE prev_ts IS NOT NULL AND us - epoch_us(prev_ts) < 10000000"
)

PIN_AVOIDANCE_SQL = (
    f"WITH {TX_CTE}, {SEQ_CTE} SELECT seq, card_id, ts AS alarm_time, prev_ts AS previous_transaction_time, "
    "ts AS current_transaction_time, prev_value AS previous_value, value AS current_value FROM sq "
    "WHERE prev_ts IS NOT NULL AND value < 100 AND prev_value < 100 AND us - epoch_us(prev_ts) < 300000000"
)

OUT_OF_ORDER_ROWS_SQL = (
    f"WITH {TX_CTE}, {SEQ_CTE} SELECT seq, card_id, ts, prev_seq AS previous_seq, prev_ts AS previous_ts, "
    "(epoch_us(prev_ts) - us) / 1e6 AS lag_seconds FROM sq WHERE ts < prev_ts"
)

_LEGS = (
    "pos AS (SELECT *, lag(seq) OVER w AS p_seq, lag(ts) OVER w AS p_ts, lag(latitude) OVER w AS p_lat, "
    "lag(longitude) OVER w AS p_lon FROM tx WHERE latitude IS NOT NULL AND longitude IS NOT NULL "
    "WINDOW w AS (PARTITION BY card_id ORDER BY seq)), "
    "legs AS (SELECT *, (epoch_us(ts) - epoch_us(p_ts)) / 1e6 AS dt, "
    "2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM (SELECT *, "
    "pow(sin(radians(latitude - p_lat) / 2), 2) + cos(radians(p_lat)) * cos(radians(latitude)) * "
    "pow(sin(radians(longitude - p_lon) / 2), 2) AS a FROM pos WHERE p_seq IS NOT NULL))"
)

TRAVEL_LEGS_SQL = (
    f"WITH {TX_CTE}, {_LEGS} SELECT seq, card_id, p_seq AS previous_seq, dt AS time_diff_sec, km AS distance_km, "
    "CASE WHEN dt > 0 THEN km / (dt / 3600) END AS estimated_speed_kmh FROM legs"
)

IMPOSSIBLE_TRAVEL_SQL = (
    f"WITH {TX_CTE}, {_LEGS} SELECT seq, card_id, ts AS alarm_time, "
    "{'lat': latitude, 'lon': longitude} AS current_location, {'lat': p_lat, 'lon': p_lon} AS previous_location, "
    "round(km, 2) AS distance_km, dt AS time_diff_sec, round(km / (dt / 3600), 2) AS estimated_speed_kmh "
    "FROM legs WHERE dt > 0 AND km / (dt / 3600) >= 900"
)

MANY_TRANSACTIONS_NO_PIN_SQL = (
    f"WITH {TX_CTE}, {SEQ_CTE}, b AS (SELECT card_id, rn // 10 AS block_no, count(*) AS size, "
    "count(*) FILTER (WHERE value < 100) AS small, arg_max(seq, rn) AS seq, arg_max(ts, rn) AS ts "
    "FROM sq GROUP BY ALL) "
    "SELECT card_id, block_no, seq, ts AS alarm_time, small AS count FROM b WHERE size = 10 AND small >= 5"
)

_WINDOWS = (
    "win AS (SELECT s.card_id, k.k AS window_no, min(s.seq) AS first_seq, max(s.seq) AS last_seq, "
    "avg(s.value) FILTER (WHERE s.value >= 0) AS window_mean, count(*) AS size FROM sq s, "
    "(SELECT unnest([0, 1]) AS d) dd, LATERAL (SELECT s.rn // 10 - dd.d AS k) k "
    "WHERE k.k >= 0 GROUP BY ALL), "
    "full_win AS (SELECT w.*, coalesce(last_value(window_mean IGNORE NULLS) OVER (PARTITION BY w.card_id "
    "ORDER BY window_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), c.avg_value) AS baseline "
    "FROM win w LEFT JOIN cards c USING (card_id) WHERE size = 20)"
)

SPENDING_BASELINES_SQL = (
    f"WITH {TX_CTE}, {CARDS_CTE}, {SEQ_CTE}, {_WINDOWS} "
    "SELECT card_id, window_no, first_seq, last_seq, window_mean, baseline FROM full_win"
)

TEN_TIMES_AVERAGE_SQL = (
    f"WITH {TX_CTE}, {CARDS_CTE}, {SEQ_CTE}, {_WINDOWS} "
    "SELECT s.seq, s.card_id, f.window_no, s.ts AS alarm_time, s.value, f.baseline AS average "
    "FROM full_win f JOIN sq s ON s.card_id = f.card_id AND s.rn BETWEEN f.window_no * 10 AND f.window_no * 10 + 19 "
    "WHERE f.baseline IS NOT NULL AND s.value >= 10 * f.baseline"
)

DORMANT_CARD_ACTIVITY_SQL = (
    f"WITH {TX_CTE}, {CARDS_CTE}, "
    "h AS (SELECT t.seq, t.card_id, list_sort(list_concat(list(epoch_us(t.ts)) OVER (PARTITION BY t.card_id "
    "ORDER BY t.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    "CASE WHEN c.last_transaction_time IS NULL THEN [] ELSE [epoch_us(c.last_transaction_time)] END), 'DESC') AS all_desc "
    "FROM tx t LEFT JOIN cards c USING (card_id)), "
    "h5 AS (SELECT seq, card_id, list_reverse(all_desc[1:5]) AS hist FROM h), "
    "g AS (SELECT *, list_filter(generate_series(2, len(hist)), lambda i: hist[i] - hist[i - 1] > 30 * 86400000000) AS big FROM h5), "
    "s AS (SELECT *, big[1] AS st FROM g WHERE len(big) > 0), "
    "c AS (SELECT *, 1 + coalesce(list_position(list_transform(generate_series(st + 1, len(hist)), "
    "lambda i: hist[i] - hist[i - 1] <= 3600000000) || [false], false) - 1, 0) AS cnt FROM s) "
    "SELECT seq, card_id, make_timestamp(hist[st])::TIMESTAMPTZ AS alarm_time, "
    "make_timestamp(hist[st])::TIMESTAMPTZ AS burst_start, cnt AS transactions_in_burst FROM c WHERE cnt >= 2"
)

RUNNING_AVAILABLE_LIMIT_SQL = (
    f"WITH {TX_CTE}, {CARDS_CTE} SELECT t.seq, t.card_id, t.ts, t.value, t.available_limit AS reported_available_limit, "
    "c.available_limit - sum(t.value) OVER (PARTITION BY t.card_id ORDER BY t.seq ROWS UNBOUNDED PRECEDING) "
    "AS running_available_limit FROM tx t LEFT JOIN cards c USING (card_id)"
)
