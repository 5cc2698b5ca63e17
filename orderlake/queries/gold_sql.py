"""Reference SQL for the expected results of the queries in `gold`."""

from orderlake.queries.bronze_sql import PARSED_LINES, REPARSED_LINES
from orderlake.queries.shared_sql import (
    CENTS,
    CLEAN,
    CUSTOMER_METRICS,
    VERSION_RANKING,
    HAS_KEYS,
    NEWEST_FIRST,
    ORDERS,
    REVENUE_METRICS,
    REVENUE_PER_DAY,
    RUN_TIME,
    SERIES,
    STATUSES,
    VALID_AMOUNT,
    build_order_ctes,
)
from orderlake.queries.silver_sql import BACKFILLED_SILVER

_MONTH = "date_trunc('month', order_date)::DATE"

DAILY_REVENUE = f"""
WITH {ORDERS}
SELECT order_date, region, {REVENUE_METRICS}, max(_silver_processed_at) AS _last_updated
FROM sales GROUP BY ALL"""

CUSTOMER_SUMMARY = f"""
WITH {ORDERS} SELECT *, {RUN_TIME} AS _last_updated FROM ({CUSTOMER_METRICS})"""

CUSTOMER_360 = f"""
WITH {ORDERS},
history AS (
    SELECT customer_id, min(valid_from) AS known_since, count(DISTINCT city) AS cities
    FROM dim_customer GROUP BY ALL),
present AS (
    FROM dim_customer WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY {VERSION_RANKING}, segment DESC NULLS LAST) = 1),
customers AS (
    SELECT customer_id, customer_name, city, segment, known_since,
           coalesce(cities, 0) AS city_count, coalesce(total_orders, 0) AS total_orders,
           last_order_date, coalesce(total_lifetime_revenue, 0) AS total_lifetime_revenue
    FROM history LEFT JOIN present USING (customer_id)
    FULL JOIN ({CUSTOMER_METRICS}) USING (customer_id))
SELECT *, rank() OVER (ORDER BY total_lifetime_revenue DESC) AS revenue_rank FROM customers"""

REVENUE_BY_CITY = f"""
WITH {ORDERS},
placed AS (
    SELECT s.*, valid_from IS NOT NULL AS matched, city
    FROM sales s LEFT JOIN dim_customer d
      ON s.customer_id = d.customer_id AND valid_from <= order_date AND order_date < valid_to
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {VERSION_RANKING}) = 1)
SELECT {_MONTH} AS order_month, matched, city, sum(cents) / 100 AS total_revenue,
       count(*) AS total_orders, count(DISTINCT customer_id) AS customers
FROM placed GROUP BY ALL"""

TABLE_TOTALS = f"""
WITH {ORDERS}
SELECT 'daily_revenue_by_region' AS table_name, count(DISTINCT (order_date, region)) AS row_count,
       count(*) AS total_orders, coalesce(sum(cents), 0) / 100 AS total_revenue
FROM sales
UNION ALL
SELECT 'customer_order_summary', count(DISTINCT customer_id), count(*),
       coalesce(sum(cents) FILTER (order_status = 'COMPLETED'), 0) / 100
FROM orders"""

REFRESHED_REVENUE = f"""
WITH {CLEAN},
versions AS (
    SELECT *, true AS stored FROM silver_orders
    UNION ALL BY NAME SELECT *, false AS stored FROM clean),
{build_order_ctes("versions", NEWEST_FIRST + ", stored DESC")}
{REVENUE_PER_DAY}"""

REGION_MIX = f"""
WITH {ORDERS},
counts AS (SELECT customer_id, region, count(*) AS n FROM orders GROUP BY ALL)
SELECT customer_id, region, n AS region_order_count,
       n / sum(n) OVER (PARTITION BY customer_id) AS order_share,
       row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, region NULLS LAST)::INT
           AS region_rank,
       n = max(n) OVER (PARTITION BY customer_id)
           AND count(*) OVER (PARTITION BY customer_id, n) > 1 AS tied_for_first
FROM counts"""

REVENUE_TREND = f"""
WITH {ORDERS}, {SERIES}
SELECT order_date, region, cents / 100 AS total_revenue, sum(cents) OVER week / 100 AS revenue_7d,
       revenue_7d / nullif(sum(sales) OVER week, 0) AS avg_order_value_7d,
       sum(cents) OVER (PARTITION BY region, {_MONTH} ORDER BY order_date) / 100
           AS revenue_month_to_date,
       100 * (cents - lag(cents, 7) OVER days) / nullif(lag(cents, 7) OVER days, 0)
           AS week_change_pct
FROM series
WINDOW days AS (PARTITION BY region ORDER BY order_date),
       week AS (PARTITION BY region ORDER BY order_date ROWS 6 PRECEDING)"""


def _rollup_level_sql(level: str, month_expr: str, region_expr: str) -> str:
    return f"""
SELECT '{level}' AS level, order_month, place AS region, count(*) AS all_orders,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (order_status = 'PENDING') AS pending_orders,
       count(*) FILTER (sold) AS sale_orders,
       coalesce(sum(cents) FILTER (sold), 0) / 100 AS total_revenue,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, {month_expr}::DATE AS order_month, {region_expr}::VARCHAR AS place,
             order_id IN (SELECT order_id FROM sales) AS sold
      FROM orders)
GROUP BY order_month, place"""


REVENUE_ROLLUP = f"""
WITH {ORDERS}
{_rollup_level_sql("MONTH_REGION", _MONTH, "region")}
UNION ALL {_rollup_level_sql("MONTH", _MONTH, "NULL")}
UNION ALL {_rollup_level_sql("REGION", "NULL", "region")}
UNION ALL {_rollup_level_sql("TOTAL", "NULL", "NULL")}"""

TOP_PRODUCTS = f"""
WITH {ORDERS},
products AS (
    SELECT {_MONTH} AS order_month, region, product_id, sum(cents) AS cents, count(*) AS n
    FROM sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT order_month, region,
       row_number() OVER (PARTITION BY order_month, region ORDER BY cents DESC, product_id)::INT
           AS product_rank,
       product_id, cents / 100 AS total_revenue, n AS total_orders,
       cents / nullif(sum(cents) OVER (PARTITION BY order_month, region), 0) AS revenue_share
FROM products QUALIFY product_rank <= 10"""

COHORT_RETENTION = f"""
WITH {ORDERS},
dated AS (
    SELECT *, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales WHERE order_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(cents) / 100 AS total_revenue
FROM dated JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3"""

RECONCILIATION = f"""
WITH marked AS (
    SELECT *, {CENTS} AS cents,
           row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1 AS latest
    FROM silver_orders)
SELECT {_MONTH} AS order_month, sum(cents) / 100 AS silver_revenue,
       count(*) FILTER (NOT latest) AS superseded_rows,
       sum(if(NOT latest, cents, 0)) / 100 AS superseded_revenue,
       sum(if(latest, cents, 0)) / 100 AS summary_revenue,
       count(*) FILTER (latest AND NOT _dq_amount_valid) AS flagged_orders,
       sum(if(latest AND NOT _dq_amount_valid, cents, 0)) / 100 AS flagged_revenue,
       sum(if(latest AND _dq_amount_valid, cents, 0)) / 100 AS daily_revenue
FROM marked WHERE order_status = 'COMPLETED' AND isfinite(order_amount) GROUP BY ALL"""

_CLOSING_DATE = "DATE '2025-03-31'"
_KNOWN_AT_CLOSING = f"(FROM silver_orders WHERE _ingestion_date <= {_CLOSING_DATE})"

RESTATEMENTS = f"""
SELECT order_date, region,
       sum(if(reported, cents, 0)) / 100 AS reported_revenue,
       count(*) FILTER (reported) AS reported_orders,
       sum(if(reported, 0, cents)) / 100 AS current_revenue,
       count(*) FILTER (NOT reported) AS current_orders,
       sum(if(reported, -cents, cents)) / 100 AS revenue_change
FROM ((WITH {build_order_ctes(_KNOWN_AT_CLOSING)} SELECT *, true AS reported FROM sales)
      UNION ALL (WITH {ORDERS} SELECT *, false FROM sales))
WHERE order_date <= {_CLOSING_DATE}
GROUP BY order_date, region HAVING revenue_change <> 0 OR reported_orders <> current_orders"""

STATUS_TRANSITIONS = """
WITH steps AS (
    SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status,
           _ingestion_date - lag(_ingestion_date) OVER w AS wait,
           coalesce(order_date, '-infinity') < lag(order_date) OVER w AS stale
    FROM (SELECT DISTINCT * FROM silver_orders)
    WINDOW w AS (PARTITION BY order_id ORDER BY _ingestion_date, seq))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(wait) AS avg_wait_days, max(wait)::INT AS max_wait_days,
       count(*) FILTER (stale) AS stale_transitions
FROM steps WHERE wait IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

_CONTENT_RANKING = """order_date DESC NULLS LAST, arrived_at DESC, order_amount DESC NULLS LAST,
    order_status DESC NULLS LAST, region DESC NULLS LAST"""

REVENUE_OF_LANDED_FILES = f"""
WITH {PARSED_LINES},
versions AS (
    SELECT order_id, order_date, arrived_at, order_amount, {VALID_AMOUNT} AS _dq_amount_valid,
           upper(nullif(trim(order_status, ' '), '')) AS order_status,
           upper(nullif(trim(region, ' '), '')) AS region
    FROM parsed WHERE declared AND _corrupt_record IS NULL AND {HAS_KEYS}),
{build_order_ctes("versions", _CONTENT_RANKING)}
{REVENUE_PER_DAY}"""

CUSTOMERS_AFTER_CATCH_UP = f"""
WITH {CLEAN},
versions AS (
    FROM clean UNION ALL BY NAME FROM silver_orders ANTI JOIN clean USING (_ingestion_date)),
{build_order_ctes("versions")}
{CUSTOMER_METRICS}"""

QUALITY_LOG = f"""
WITH silver AS ({BACKFILLED_SILVER}),
days AS (SELECT _ingestion_date, count(*) AS n FROM bronze_orders GROUP BY ALL),
cleaned AS (
    SELECT _ingestion_date, count(seq) AS n,
           count(seq) FILTER (order_id IS NULL OR customer_id IS NULL) AS no_nulls,
           count(seq) - count(DISTINCT order_id) AS no_duplicates,
           count(DISTINCT order_status) FILTER (order_status NOT IN {STATUSES}) AS valid_values
    FROM days LEFT JOIN silver USING (_ingestion_date) GROUP BY ALL),
sizes AS (
    SELECT *, nullif(lag(n) OVER (PARTITION BY layer ORDER BY _ingestion_date), 0) AS before
    FROM (SELECT 'bronze' AS layer, * FROM days
          UNION ALL SELECT 'silver', _ingestion_date, n FROM cleaned)),
results AS (
    SELECT layer AS table_name, _ingestion_date, 'not_empty' AS check_type, 'CRITICAL' AS severity,
           n::DOUBLE AS measured, n > 0 AS passed
    FROM sizes
    UNION ALL
    SELECT layer, _ingestion_date, 'row_count_drift', if(before IS NULL, 'INFO', 'WARNING'),
           abs(n - before) * 100 / before, coalesce(abs(n - before) * 5 <= before, true)
    FROM sizes
    UNION ALL
    SELECT 'silver', _ingestion_date, kind, if(kind = 'valid_values', 'WARNING', 'CRITICAL'),
           found, found = 0
    FROM (UNPIVOT cleaned ON no_nulls, no_duplicates, valid_values INTO NAME kind VALUE found))
SELECT * EXCLUDE (passed), if(passed, 'PASSED', 'FAILED') AS status FROM results
UNION ALL
SELECT unnest(['daily_revenue_by_region', 'customer_order_summary']), NULL, 'no_duplicates',
       'CRITICAL', 0, 'PASSED'
WHERE NOT EXISTS (FROM results WHERE severity = 'CRITICAL' AND NOT passed)"""

_ROWS_FROM_VALID_FILES = """(FROM clean WHERE _source_file IN (
    SELECT _source_file FROM bronze_orders
    GROUP BY ALL HAVING 20 * count(_corrupt_record) <= count(*)))"""

REVENUE_AROUND_WITHDRAWAL = f"""
WITH {CLEAN},
b AS (WITH {build_order_ctes("clean")} {REVENUE_PER_DAY}),
a AS (WITH {build_order_ctes(_ROWS_FROM_VALID_FILES)} {REVENUE_PER_DAY})
SELECT coalesce(b.order_date, a.order_date) AS order_date, coalesce(b.region, a.region) AS region,
       coalesce(b.total_revenue, 0) AS revenue_before, coalesce(b.total_orders, 0) AS orders_before,
       coalesce(a.total_revenue, 0) AS revenue_after, coalesce(a.total_orders, 0) AS orders_after
FROM b FULL JOIN a
  ON b.order_date IS NOT DISTINCT FROM a.order_date AND b.region IS NOT DISTINCT FROM a.region"""

RECOVERY_IMPACT = f"""
WITH mended AS (
    FROM bronze_orders UNION ALL BY NAME FROM ({REPARSED_LINES}) WHERE outcome = 'RECOVERED'),
signed AS (
    (WITH {CLEAN}, {build_order_ctes("clean")} SELECT order_date, region, cents, -1 AS sign FROM sales)
    UNION ALL
    (WITH {CLEAN.replace("bronze_orders", "mended")}, {build_order_ctes("clean")}
     SELECT order_date, region, cents, 1 FROM sales))
SELECT order_date, region, sum(cents * sign) / 100 AS revenue_change,
       sum(sign)::BIGINT AS orders_change
FROM signed GROUP BY ALL HAVING revenue_change <> 0 OR orders_change <> 0"""
