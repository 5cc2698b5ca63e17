"""Reference SQL for the exact (non-approximate) queries in `quality`."""

from orderlake.queries.shared_sql import (
    CLEAN,
    FEED_COLUMNS,
    HAS_KEYS,
    ORDERS,
    SERIES,
    STATUSES,
    VALID_AMOUNT,
)

_READABLE_CTE = "readable AS (FROM bronze_orders WHERE _corrupt_record IS NULL)"
_COLUMNS = FEED_COLUMNS.split(", ")
_UNION = "\nUNION ALL\n"

# The check suite report without its descriptive text columns.
SUITE_METRICS = f"""
WITH days AS (
    SELECT count(*) AS n, lag(count(*)) OVER (ORDER BY _ingestion_date) AS before
    FROM bronze_orders GROUP BY _ingestion_date ORDER BY _ingestion_date DESC LIMIT 1),
measures(name, severity, measured, most) AS (
    SELECT 'not_empty', 'CRITICAL', count(*), NULL FROM bronze_orders
    UNION ALL SELECT 'order_id.no_nulls', 'CRITICAL', count(*) - count(order_id), 0
              FROM bronze_orders
    UNION ALL SELECT 'customer_id.no_nulls', 'CRITICAL', count(*) - count(customer_id), 0
              FROM bronze_orders
    UNION ALL SELECT 'order_id.no_duplicates', 'CRITICAL', count(*) - count(DISTINCT [order_id]), 0
              FROM bronze_orders
    UNION ALL SELECT 'order_status.valid_values', 'WARNING', count(DISTINCT order_status), 0
              FROM bronze_orders WHERE order_status NOT IN {STATUSES}
    UNION ALL SELECT 'row_count_drift', if(max(before) IS NULL, 'INFO', 'WARNING'),
                     max(abs(n - before) * 100 / before), 20
              FROM days),
judged AS (
    SELECT *, if(most IS NULL, measured > 0, coalesce(measured <= most, true)) AS passed
    FROM measures)
SELECT 'orders.' || name AS check_name, if(passed, 'PASSED', 'FAILED') AS status, severity,
       measured, bool_and(passed OR severity <> 'CRITICAL') OVER () AS may_proceed
FROM judged"""

_RULE_TABLES = ("bronze_orders", "silver_orders", "dim_customer", "customer_updates")

_TABLE_COLUMNS = _UNION.join(
    f"""SELECT '{table}' AS table_name, column_name, column_type FROM (DESCRIBE {table})"""
    for table in _RULE_TABLES
)
_TABLE_SIZES = _UNION.join(
    f"SELECT '{table}' AS table_name, count(*) AS size FROM {table}"
    for table in _RULE_TABLES
)
_TABLE_VALUES = _UNION.join(
    f"""SELECT '{table}' AS table_name, column_name, count(*) AS n,
           if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text) AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE {table}) USING (column_name) GROUP BY ALL"""
    for table in _RULE_TABLES
)

RULE_RESULTS = f"""
WITH counted AS (
    SELECT rule_id, sum(n) FILTER (value IS NULL) AS nulls, sum(n - 1) AS repeats,
           sum(n) FILTER (NOT list_contains(coalesce(allowed_values, []), value)) AS strangers
    FROM quality_rules JOIN ({_TABLE_VALUES}) USING (table_name, column_name) GROUP BY ALL),
measures AS (
    SELECT rule_id, table_name, check_type,
           coalesce(severity, if(check_type = 'valid_values', 'WARNING', 'CRITICAL')) AS severity,
           CASE WHEN check_type = 'not_empty' THEN size
                WHEN column_type IS NULL THEN NULL
                WHEN check_type = 'no_nulls' THEN coalesce(nulls, 0)
                WHEN check_type = 'no_duplicates' THEN coalesce(repeats, 0)
                WHEN check_type = 'valid_values' AND column_type = 'VARCHAR'
                THEN coalesce(strangers, 0) END::BIGINT AS measured
    FROM quality_rules LEFT JOIN counted USING (rule_id)
    LEFT JOIN ({_TABLE_SIZES}) USING (table_name)
    LEFT JOIN ({_TABLE_COLUMNS}) USING (table_name, column_name))
SELECT rule_id, table_name,
       CASE WHEN measured IS NULL THEN 'SKIPPED'
            WHEN (measured > 0) = (check_type = 'not_empty') THEN 'PASSED'
            ELSE 'FAILED' END AS status,
       severity, measured,
       bool_and(status <> 'FAILED' OR severity <> 'CRITICAL') OVER (PARTITION BY table_name)
           AS table_may_proceed
FROM measures"""

_KEY_METRICS = _UNION.join(
    f"""SELECT '{table}' AS table_name,
           unnest(['not_empty', 'no_nulls', 'no_duplicates']) AS check_type,
           unnest([count(*), count(*) FILTER (list_count({key}) < len({key})),
                   count(*) - count(DISTINCT {key})]) AS measured,
           unnest(['', ' nulls', ' duplicates']) AS unit
    FROM {table}"""
    for table, key in (
        ("orders", "[o_orderkey]"),
        ("customer", "[c_custkey]"),
        ("events", "[event_id]"),
        ("lineitem", "[l_orderkey, l_linenumber]"),
    )
)

WAREHOUSE_KEYS = f"""
SELECT table_name, check_type, measured,
       if((measured > 0) = (unit = ''), 'PASSED', 'FAILED') AS status,
       measured || unit AS actual, if(unit = '', '> 0', '0' || unit) AS expected,
       bool_and(status = 'PASSED') OVER (PARTITION BY table_name) AS table_may_proceed
FROM ({_KEY_METRICS})"""

BATCH_OUTCOMES = f"""
WITH days AS (
    SELECT unnest(generate_series(min(_ingestion_date), max(_ingestion_date), INTERVAL 1 DAY))::DATE
        AS _ingestion_date
    FROM bronze_orders)
SELECT _source_system, _ingestion_date, count(seq) AS row_count,
       count(seq) FILTER (order_id IS NULL OR customer_id IS NULL) AS null_key_rows,
       count(seq) - count(DISTINCT [order_id]) FILTER (seq IS NOT NULL) AS duplicate_rows,
       count(seq) FILTER (order_status NOT IN {STATUSES}) AS unexpected_status_rows,
       CASE WHEN row_count = 0 OR null_key_rows + duplicate_rows > 0 THEN 'STOP'
            WHEN unexpected_status_rows > 0 THEN 'ALERT' ELSE 'PASS' END AS outcome
FROM (SELECT DISTINCT _source_system FROM bronze_orders) JOIN days ON true
LEFT JOIN bronze_orders USING (_source_system, _ingestion_date)
GROUP BY 1, 2"""

_NULL_COUNTS = _UNION.join(
    f"""SELECT _ingestion_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count
    FROM readable GROUP BY ALL""" for name in _COLUMNS
)

NULL_CHECKS = f"""
WITH {_READABLE_CTE}
SELECT _ingestion_date, column_name, row_count, null_count, null_count / row_count AS null_share,
       blank_count, 'orders.' || column_name || '.no_nulls' AS check_name,
       if(null_count = 0, 'PASSED', 'FAILED') AS status,
       if(column_name IN ('order_id', 'customer_id'), 'CRITICAL', 'INFO') AS severity,
       null_count || ' nulls' AS actual, '0 nulls' AS expected
FROM ({_NULL_COUNTS})"""

ROW_COUNT_DRIFT = """
WITH days AS (
    SELECT _ingestion_date, count(*) AS n, lag(count(*)) OVER (ORDER BY _ingestion_date) AS m
    FROM bronze_orders GROUP BY 1),
changes AS (SELECT *, (2000 * abs(n - m) + m) // (2 * m) AS tenths FROM days)
SELECT _ingestion_date, n AS row_count, coalesce(m, 0) AS previous_count,
       abs(n - m) * 100 / m AS pct_change, if(abs(n - m) * 5 > m, 'FAILED', 'PASSED') AS status,
       if(m IS NULL, 'INFO', 'WARNING') AS severity,
       coalesce(n || ' rows (' || tenths // 10 || '.' || tenths % 10 || '% change)', n::VARCHAR)
           AS actual,
       coalesce('Within 20.0% of ' || m, 'N/A (no previous count)') AS expected
FROM changes"""

UNEXPECTED_STATUSES = f"""
WITH {_READABLE_CTE}
SELECT _source_system, code AS order_status, count(*) AS row_count,
       min(_ingestion_date) AS first_seen, max(_ingestion_date) AS last_seen,
       arg_min(_source_file, seq) AS first_file
FROM (SELECT *, upper(trim(order_status, ' ')) AS code FROM readable)
WHERE code <> '' AND code NOT IN {STATUSES} GROUP BY ALL"""

INVALID_ROWS = f"""
WITH tested AS (
    SELECT *, list_filter([
        if(_corrupt_record IS NOT NULL, 'corrupt', NULL),
        if(coalesce(trim(order_id, ' '), '') = '', 'missing_order_id', NULL),
        if(coalesce(trim(customer_id, ' '), '') = '', 'missing_customer_id', NULL),
        if(NOT {VALID_AMOUNT}, 'invalid_amount', NULL),
        if(upper(nullif(trim(order_status, ' '), '')) NOT IN {STATUSES}, 'unexpected_status', NULL),
        if(order_date IS NULL, 'missing_date', NULL),
        if(order_date > _ingestion_timestamp, 'future_date', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM bronze_orders)
SELECT seq, order_id, _source_file, array_to_string(broken, ',') AS failed_rules,
       len(broken)::INT AS failed_count,
       if(_corrupt_record IS NULL AND {HAS_KEYS}, 'WARNING', 'CRITICAL') AS severity
FROM tested WHERE len(broken) > 0"""

DUPLICATE_ORDERS = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT ({FEED_COLUMNS})) AS distinct_versions,
       count(DISTINCT _ingestion_date) AS ingestion_dates,
       min(_ingestion_timestamp) AS first_loaded, max(_ingestion_timestamp) AS last_loaded,
       if(distinct_versions = 1, 'RESENT', 'CONFLICTING') AS kind
FROM bronze_orders GROUP BY order_id HAVING count(*) > 1"""

FILE_SCORECARD = f"""
SELECT _source_system, _source_file, count(*) AS row_count, count(_corrupt_record) AS corrupt_rows,
       count(*) FILTER (_corrupt_record IS NULL AND NOT {HAS_KEYS}) AS missing_key_rows,
       count(*) FILTER (_corrupt_record IS NULL AND {HAS_KEYS} AND NOT {VALID_AMOUNT})
           AS invalid_amount_rows,
       (corrupt_rows + missing_key_rows + invalid_amount_rows) / row_count AS bad_share,
       count(DISTINCT _ingestion_timestamp) AS loads, min(_ingestion_timestamp) AS first_loaded,
       count(*) - count(DISTINCT seq) AS repeated_rows
FROM bronze_orders GROUP BY 1, 2"""

LATE_ARRIVALS = f"""
WITH {_READABLE_CTE},
batches AS (
    SELECT _source_system, _ingestion_date, count(*) AS row_count,
           count(*) FILTER (lag IS NULL) AS undated_rows, count(*) FILTER (lag < 0) AS future_rows,
           count(*) FILTER (lag = 0) AS same_day_rows, count(*) FILTER (lag > 0) AS late_rows,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT *, (_ingestion_date - order_date::DATE)::INT AS lag FROM readable) GROUP BY ALL)
SELECT * EXCLUDE (lags), lags[(95 * len(lags) + 99) // 100] AS p95_lag_days,
       lags[(99 * len(lags) + 99) // 100] AS p99_lag_days, lags[-1] AS max_lag_days
FROM batches"""

JOIN_KEY_ISSUES = f"""
WITH {ORDERS},
customers AS (
    SELECT customer_id, order_count, count(is_current) AS versions,
           count(*) FILTER (is_current) AS current_rows
    FROM (SELECT customer_id, count(*) AS order_count FROM orders GROUP BY ALL)
    LEFT JOIN dim_customer USING (customer_id) GROUP BY ALL)
SELECT customer_id,
       CASE WHEN versions = 0 THEN 'UNKNOWN' WHEN current_rows = 0 THEN 'NO_CURRENT'
            ELSE 'FAN_OUT' END AS problem,
       order_count, current_rows, order_count * current_rows AS joined_rows
FROM customers WHERE current_rows <> 1"""

NEAR_MISS_KEYS = rf"""
WITH {ORDERS}
SELECT o.customer_id, count(DISTINCT order_id) AS order_count, min(d.customer_id) AS suggested_key,
       count(DISTINCT d.customer_id) AS candidates
FROM (FROM orders ANTI JOIN dim_customer USING (customer_id)) o
JOIN dim_customer d ON upper(regexp_replace(o.customer_id, '[\s\pZ]', '', 'g'))
                     = upper(regexp_replace(d.customer_id, '[\s\pZ]', '', 'g'))
GROUP BY ALL"""


def _column_profile_sql(name: str) -> str:
    finite_amount = "if(isfinite(order_amount), order_amount, NULL)"
    numeric_expr = {"order_amount": finite_amount, "order_date": "NULL"}.get(
        name, f"length({name})"
    )
    timestamp_expr = name if name == "order_date" else "NULL"
    return f"""
    SELECT _source_system, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           min(x) AS min_number, max(x) AS max_number, avg(x) AS mean_number,
           stddev_samp(x) AS stddev_number, min(t) AS min_time, max(t) AS max_time
    FROM (SELECT *, {numeric_expr}::DOUBLE AS x, {timestamp_expr}::TIMESTAMP AS t FROM readable) GROUP BY 1"""


COLUMN_PROFILE = (
    f"WITH {_READABLE_CTE} {_UNION.join(map(_column_profile_sql, _COLUMNS))}"
)

_UNPIVOT_CATEGORIES = "UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_status, region, product_id))"

CATEGORY_DRIFT = f"""
WITH {CLEAN},
usual AS (SELECT column_name, value, count(*) AS m FROM silver_orders {_UNPIVOT_CATEGORIES} GROUP BY ALL),
paired AS (
    SELECT _ingestion_date, column_name, value, coalesce(sum(n), 0) AS n, coalesce(sum(m), 0) AS m
    FROM (SELECT _ingestion_date, column_name, value, 1 AS n FROM clean {_UNPIVOT_CATEGORIES}
          UNION ALL BY NAME FROM usual JOIN (SELECT DISTINCT _ingestion_date FROM clean) ON true)
    GROUP BY ALL),
shares AS (
    SELECT *, abs(n / sum(n) OVER w - m / nullif(sum(m) OVER w, 0)) AS difference
    FROM paired WINDOW w AS (PARTITION BY _ingestion_date, column_name))
SELECT _ingestion_date, column_name, sum(n)::BIGINT AS row_count, sum(difference) / 2 AS distance,
       count(*) FILTER (m = 0) AS unseen_values, sum(if(m = 0, n, 0))::BIGINT AS unseen_rows
FROM shares GROUP BY ALL"""


def _unusual_count_sql(column: str) -> str:
    return f"""count({column}) FILTER ({column} NOT IN (
           SELECT {column} FROM silver_orders WHERE {column} IS NOT NULL GROUP BY 1
           HAVING count(*) * 100 >= (SELECT count(*) FROM silver_orders)))"""


LEARNED_RULE_RESULTS = f"""
WITH {CLEAN},
ranges AS (
    SELECT product_id, amounts[(len(amounts) + 99) // 100] AS low,
           amounts[(99 * len(amounts) + 99) // 100] AS high
    FROM (SELECT product_id, list(order_amount ORDER BY order_amount) AS amounts FROM silver_orders
          WHERE _dq_amount_valid AND isfinite(order_amount) GROUP BY ALL)
    WHERE len(amounts) >= 30)
SELECT _ingestion_date, count(*) AS row_count, {_unusual_count_sql("order_status")} AS unusual_status_rows,
       {_unusual_count_sql("region")} AS unusual_region_rows, count(low) AS tested_amount_rows,
       count(*) FILTER (order_amount < low) AS low_amount_rows,
       count(*) FILTER (order_amount > high) AS high_amount_rows
FROM clean c LEFT JOIN ranges r ON r.product_id = c.product_id AND isfinite(order_amount)
GROUP BY 1"""

_AMOUNTS = """amounts AS (
    SELECT order_id, product_id, order_amount FROM orders
    WHERE product_id IS NOT NULL AND _dq_amount_valid AND isfinite(order_amount))"""

AMOUNT_OUTLIERS = f"""
WITH {ORDERS}, {_AMOUNTS}
SELECT *, count(*) OVER w AS product_orders, avg(order_amount) OVER w AS product_mean,
       stddev_samp(order_amount) OVER w AS product_stddev,
       (order_amount - product_mean) / product_stddev AS z_score
FROM amounts WINDOW w AS (PARTITION BY product_id)
QUALIFY min(order_amount) OVER w < max(order_amount) OVER w AND abs(z_score) > 3"""

AMOUNT_FENCES = f"""
WITH {ORDERS},
sorted AS (
    SELECT product_id, count(*) AS n, list(cents ORDER BY cents) AS xs FROM orders
    WHERE _dq_amount_valid AND isfinite(order_amount) GROUP BY ALL),
quartiles AS (SELECT *, xs[(n + 3) // 4] AS a, xs[(3 * n + 3) // 4] AS b FROM sorted)
SELECT product_id, n AS order_count, a / 100 AS q1, xs[(n + 1) // 2] / 100 AS median_amount,
       b / 100 AS q3, (5 * a - 3 * b) / 200 AS lower_fence, (5 * b - 3 * a) / 200 AS upper_fence,
       len(list_filter(xs, lambda x: 2 * x < 5 * a - 3 * b)) AS low_outliers,
       len(list_filter(xs, lambda x: 2 * x > 5 * b - 3 * a)) AS high_outliers
FROM quartiles"""

CLIPPED_AMOUNTS = f"""
WITH RECURSIVE {ORDERS}, {_AMOUNTS},
passes AS (
    SELECT product_id, order_amount AS x, 0 AS pass FROM amounts
    UNION ALL
    SELECT product_id, x, pass + 1 FROM passes WHERE pass < 10
    WINDOW w AS (PARTITION BY product_id)
    QUALIFY min(x) OVER w = max(x) OVER w OR abs(x - avg(x) OVER w) <= 3 * stddev_samp(x) OVER w),
sizes AS (
    SELECT product_id, max(n) AS order_count, (count(DISTINCT n) - 1)::INT AS rounds
    FROM (SELECT product_id, pass, count(*) AS n FROM passes GROUP BY ALL) GROUP BY ALL)
SELECT product_id, order_count, count(*) AS kept_orders, rounds, avg(x) AS kept_mean,
       stddev_samp(x) AS kept_stddev, min(x) AS kept_min, max(x) AS kept_max
FROM passes JOIN sizes USING (product_id) WHERE pass = 10 GROUP BY ALL"""

REVENUE_ANOMALIES = f"""
WITH {ORDERS}, {SERIES}
SELECT order_date, region, cents / 100 AS total_revenue, avg(cents) OVER w / 100 AS baseline_mean,
       stddev_samp(cents) OVER w / 100 AS baseline_stddev,
       if(min(cents) OVER w < max(cents) OVER w,
          (total_revenue - baseline_mean) / baseline_stddev, NULL) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM series
WINDOW w AS (PARTITION BY region ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 28"""
