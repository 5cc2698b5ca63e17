"""Batch SQL equivalents of the queries in `streams`, evaluated over the full input."""

from orderlake.queries.history_sql import DAILY_UPDATES, build_scd2_sql
from orderlake.queries.shared_sql import (
    CLEAN,
    FEED_COLUMNS,
    CUSTOMER_METRICS,
    VERSION_RANKING,
    REVENUE_PER_DAY,
    VALID_AMOUNT,
    build_order_ctes,
)

_ORDERS = f"{CLEAN}, {build_order_ctes('clean')}"

CLEAN_ROWS = f"""
WITH {CLEAN} SELECT seq, {FEED_COLUMNS}, _ingestion_date, _dq_amount_valid FROM clean"""

DEDUPLICATED_ROWS = f"""
SELECT DISTINCT _ingestion_date, {FEED_COLUMNS} FROM bronze_orders WHERE _corrupt_record IS NULL"""

ENRICHED_ORDERS = f"""
WITH {CLEAN},
customers AS (
    FROM dim_customer WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY {VERSION_RANKING}, segment DESC NULLS LAST) = 1)
SELECT seq, order_id, customer_id, order_amount, order_date, is_current IS NOT NULL AS matched,
       customer_name, city, segment
FROM clean LEFT JOIN customers USING (customer_id)"""

ORDER_STATES = f"""
WITH {_ORDERS}
SELECT {FEED_COLUMNS}, seq, _dq_amount_valid, rows_seen, first_loaded
FROM orders
JOIN (SELECT order_id, count(*) AS rows_seen, min(_ingestion_timestamp) AS first_loaded
      FROM clean GROUP BY ALL) USING (order_id)"""

LIVE_REVENUE = f"WITH {_ORDERS} {REVENUE_PER_DAY}"

LIVE_CUSTOMERS = f"WITH {_ORDERS} {CUSTOMER_METRICS}"

QUALITY_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, _source_system,
       count(*) AS row_count, count(_corrupt_record) AS corrupt_rows,
       count(*) FILTER (_corrupt_record IS NULL AND (order_id IS NULL OR customer_id IS NULL))
           AS null_key_rows,
       count(*) FILTER (_corrupt_record IS NULL AND NOT {VALID_AMOUNT}) AS invalid_amount_rows,
       null_key_rows > 0 AS critical
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, _ingestion_timestamp)
                    - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM bronze_orders)
GROUP BY window_start, _source_system"""

HISTORY_OF_UPDATES = build_scd2_sql(
    DAILY_UPDATES,
    "customer_id",
    "effective_date",
    "customer_name, city",
    "customer_name, city, segment",
)
