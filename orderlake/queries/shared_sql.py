"""Shared fragments of the reference SQL, in the DuckDB dialect.

The reference SQL favours readability over performance and shares no logic with the Spark code.
"""

RUN_TIME = "TIMESTAMP '2025-09-01 02:00:00'"
OPEN_END_DATE = "DATE '9999-12-31'"

FEED_COLUMNS = (
    "order_id, customer_id, product_id, order_amount, order_status, order_date, region"
)
STATUSES = "('COMPLETED', 'PENDING', 'CANCELLED')"

HAS_KEYS = "coalesce(trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> '', false)"
VALID_AMOUNT = "coalesce(order_amount > 0 AND NOT isnan(order_amount), false)"
CENTS = """CASE
    WHEN NOT isfinite(order_amount) THEN NULL
    WHEN abs(order_amount) < 1e16
    THEN (round(order_amount::VARCHAR::DECIMAL(38, 18), 2) * 100)::HUGEINT
    WHEN abs(order_amount) < 1e24 THEN order_amount::VARCHAR::DECIMAL(38, 0)::HUGEINT * 100 END"""

NEWEST_FIRST = "order_date DESC NULLS LAST, _ingestion_date DESC, seq DESC"
VERSION_RANKING = "valid_from DESC, valid_to DESC, customer_name DESC NULLS LAST, city DESC NULLS LAST"

CLEAN = f"""clean AS (
    SELECT * EXCLUDE (_corrupt_record) REPLACE (
               trim(customer_id, ' ') AS customer_id,
               nullif(trim(product_id, ' '), '') AS product_id,
               upper(nullif(trim(order_status, ' '), '')) AS order_status,
               upper(nullif(trim(region, ' '), '')) AS region),
           {VALID_AMOUNT} AS _dq_amount_valid
    FROM bronze_orders WHERE _corrupt_record IS NULL AND {HAS_KEYS})"""


def build_order_ctes(versions_table: str, order_by: str = NEWEST_FIRST) -> str:
    """Build the `orders` and `sales` CTEs from a table of order versions."""
    return f"""orders AS (
    SELECT *, {CENTS} AS cents FROM {versions_table}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {order_by}) = 1),
sales AS (
    SELECT * REPLACE (order_date::DATE AS order_date) FROM orders
    WHERE order_status = 'COMPLETED' AND _dq_amount_valid AND cents IS NOT NULL)"""


ORDERS = build_order_ctes("silver_orders")

REVENUE_METRICS = """sum(cents) / 100 AS total_revenue, count(*) AS total_orders,
       sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100
           AS avg_order_value"""

REVENUE_PER_DAY = (
    f"SELECT order_date, region, {REVENUE_METRICS} FROM sales GROUP BY ALL"
)

CUSTOMER_METRICS = """
SELECT customer_id,
       coalesce(sum(cents) FILTER (order_status = 'COMPLETED'), 0) / 100 AS total_lifetime_revenue,
       count(*) AS total_orders,
       count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       first(region ORDER BY in_region DESC, region NULLS LAST) AS favourite_region
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, region) AS in_region FROM orders)
GROUP BY customer_id"""


def build_series_cte(end_date_expr: str) -> str:
    """Build the `calendar` and `series` CTEs for zero-filled daily sales per region.

    The series runs from the first ingestion date in silver through `end_date_expr`.
    """
    return f"""calendar AS (
    SELECT unnest(generate_series(min(_ingestion_date), {end_date_expr}, INTERVAL 1 DAY))::DATE AS day
    FROM silver_orders),
series AS (
    SELECT day AS order_date, r.region, coalesce(sum(cents), 0) AS cents, count(cents) AS sales
    FROM (SELECT DISTINCT region FROM sales WHERE order_date IN (FROM calendar)) r
    JOIN calendar ON true
    LEFT JOIN sales s ON s.order_date = day AND s.region IS NOT DISTINCT FROM r.region
    GROUP BY ALL)"""


SERIES = build_series_cte("max(_ingestion_date)")
