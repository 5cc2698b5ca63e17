"""Reference SQL for the queries in `silver`."""

from orderlake.queries.bronze_sql import PARSED_LINES, AMOUNT_FROM_TEXT
from orderlake.queries.shared_sql import (
    CLEAN,
    FEED_COLUMNS,
    HAS_KEYS,
    NEWEST_FIRST,
    RUN_TIME,
    VALID_AMOUNT,
)

BACKFILLED_SILVER = f"""
WITH {CLEAN}
SELECT *, {RUN_TIME} AS _silver_processed_at FROM clean
QUALIFY row_number() OVER (PARTITION BY _ingestion_date, order_id ORDER BY {NEWEST_FIRST}) = 1"""

LATEST_PARTITION = f"""
FROM ({BACKFILLED_SILVER})
WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM bronze_orders)"""

DATES_AFTER_RERUN = f"""
WITH rerun AS (
    FROM ({BACKFILLED_SILVER})
    WHERE _ingestion_date = (SELECT min(_ingestion_date) FROM bronze_orders))
SELECT _ingestion_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (_dq_amount_valid) AS valid_amount_rows,
       max(_silver_processed_at) AS last_processed_at
FROM (FROM rerun UNION ALL BY NAME FROM silver_orders ANTI JOIN rerun USING (_ingestion_date))
GROUP BY ALL"""

EVOLVED_SILVER = f"""
SELECT seq, order_id, trim(customer_id, ' ') AS customer_id, NULL::VARCHAR AS product_id,
       amount AS order_amount, upper(nullif(trim(order_status, ' '), '')) AS order_status,
       order_date, upper(nullif(trim(region, ' '), '')) AS region,
       sales_channel, discount_amount, delivery_note, _ingestion_date,
       coalesce(amount > 0, false) AS _dq_amount_valid, sent AND amount IS NULL AS _dq_cast_failed
FROM (SELECT *, {AMOUNT_FROM_TEXT} AS amount, coalesce(trim(order_amount, ' ') <> '', false) AS sent
      FROM bronze_orders_v2 WHERE _corrupt_record IS NULL AND {HAS_KEYS})
QUALIFY row_number() OVER (PARTITION BY _ingestion_date, order_id ORDER BY {NEWEST_FIRST}) = 1"""

SILVER_AFTER_SCHEDULED_RUNS = f"""
WITH {PARSED_LINES},
loaded AS (
    SELECT order_id, trim(customer_id, ' ') AS customer_id,
           nullif(trim(product_id, ' '), '') AS product_id, order_amount,
           upper(nullif(trim(order_status, ' '), '')) AS order_status, order_date,
           upper(nullif(trim(region, ' '), '')) AS region,
           CASE WHEN arrived_at < '2025-08-15 02:00:00' THEN TIMESTAMP '2025-08-15 02:00:00'
                WHEN arrived_at < '2025-08-20 02:00:00' THEN TIMESTAMP '2025-08-20 02:00:00'
                ELSE {RUN_TIME} END AS _ingestion_timestamp,
           _ingestion_timestamp::DATE AS _ingestion_date
    FROM parsed WHERE declared AND _corrupt_record IS NULL AND {HAS_KEYS})
FROM loaded QUALIFY 1 = row_number() OVER (
    PARTITION BY _ingestion_date, order_id
    ORDER BY order_date DESC NULLS LAST, order_amount DESC NULLS LAST, order_status DESC NULLS LAST,
             region DESC NULLS LAST, customer_id DESC, product_id DESC NULLS LAST)"""

_ROW_OUTCOMES = f"""faults AS (
    SELECT *, CASE WHEN _corrupt_record IS NOT NULL THEN 'CORRUPT'
                   WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'MISSING_ORDER_ID'
                   WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'MISSING_CUSTOMER_ID'
              END AS fault
    FROM bronze_orders),
fates AS (
    SELECT *, coalesce(fault, if(row_number() OVER w > 1, 'DUPLICATE', 'KEPT')) AS reason,
           if(fault IS NULL, first_value(seq) OVER w, NULL) AS kept_seq
    FROM faults WINDOW w AS (PARTITION BY fault, _ingestion_date, order_id ORDER BY {NEWEST_FIRST}))
"""

QUARANTINED_ROWS = f"""
WITH {_ROW_OUTCOMES}
SELECT seq, {FEED_COLUMNS}, _corrupt_record, _ingestion_date, _source_file, reason, kept_seq
FROM fates WHERE reason <> 'KEPT'"""

ROW_RECONCILIATION = f"""
WITH {_ROW_OUTCOMES}
SELECT _ingestion_date, count(*) AS rows_read,
       count(*) FILTER (reason = 'CORRUPT') AS corrupt_rows,
       count(*) FILTER (reason LIKE 'MISSING%') AS missing_key_rows,
       count(*) FILTER (reason = 'DUPLICATE') AS duplicate_rows,
       count(*) FILTER (reason = 'KEPT') AS rows_written,
       count(*) FILTER (reason = 'KEPT' AND NOT {VALID_AMOUNT}) AS invalid_amount_rows
FROM fates GROUP BY ALL"""

SPELLING_VARIANTS = """
SELECT column_name, _source_system, raw_value,
       upper(nullif(trim(raw_value, ' '), '')) AS standard_value,
       standard_value IS DISTINCT FROM raw_value AS changed, count(*) AS row_count
FROM (UNPIVOT bronze_orders ON order_status, region INTO NAME column_name VALUE raw_value)
WHERE _corrupt_record IS NULL GROUP BY 1, 2, 3"""

UPSERTED_ORDERS = f"""
WITH {CLEAN}
SELECT {FEED_COLUMNS}, seq, _ingestion_date, _dq_amount_valid,
       CASE WHEN stored THEN 'KEPT'
            WHEN bool_or(stored) OVER (PARTITION BY order_id) THEN 'UPDATED'
            ELSE 'INSERTED' END AS action
FROM (SELECT *, true AS stored FROM silver_orders
      UNION ALL BY NAME SELECT *, false AS stored FROM clean)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}, stored DESC) = 1"""
