"""Reference SQL for the queries in `models`. Scores and segments cannot be expressed in SQL."""

from orderlake.queries.shared_sql import ORDERS, build_series_cte

REVENUE_FORECAST = f"""
WITH {ORDERS}, {build_series_cte("max(_ingestion_date) - 1")},
points AS (
    SELECT region, dayofweek(order_date) AS weekday, cents / 100 AS y,
           order_date - (SELECT max(day) FROM calendar) AS x
    FROM series WHERE (SELECT count(*) FROM calendar) >= 14),
slopes AS (
    SELECT region, regr_slope(dy, dx) AS daily_trend
    FROM (SELECT region, y - avg(y) OVER w AS dy, x - avg(x) OVER w AS dx
          FROM points WINDOW w AS (PARTITION BY region, weekday))
    GROUP BY ALL),
future AS (
    SELECT ahead, (SELECT max(day) FROM calendar) + ahead::INT AS forecast_date
    FROM generate_series(1, 14) t(ahead))
SELECT p.region, forecast_date, avg(y + daily_trend * (ahead - x)) AS forecast_revenue, daily_trend
FROM points p JOIN slopes s ON s.region IS NOT DISTINCT FROM p.region
JOIN future ON dayofweek(forecast_date) = weekday
GROUP BY ALL"""

REVIEW_SPLITS = f"""
WITH {ORDERS}
SELECT order_id,
       CASE WHEN is_wrong IS NULL THEN 'UNLABELLED'
            WHEN reviewed_on < DATE '2025-04-01' THEN 'TRAIN' ELSE 'TEST' END AS split,
       is_wrong AS label
FROM orders LEFT JOIN amount_reviews USING (order_id)
WHERE isfinite(order_amount) AND order_amount > 0"""

RANKED_ORDERS = f"""
WITH {ORDERS}
SELECT order_id, customer_id, product_id, order_amount, order_date, region FROM orders"""

_LAST_DAY = "(SELECT max(_ingestion_date) FROM silver_orders)"

CUSTOMERS_AT_CUTOFF = f"""
WITH {ORDERS}
SELECT customer_id, count(*) FILTER (day < cutoff) AS prior_orders,
       (cutoff - max(day) FILTER (day < cutoff))::INT AS recency_days,
       bool_or(day >= cutoff AND day < cutoff + 28) AS ordered_again
FROM (SELECT *, order_date::DATE AS day, {_LAST_DAY} - 28 AS cutoff FROM orders)
GROUP BY customer_id, cutoff HAVING prior_orders > 0"""

CUSTOMER_PURCHASE_FEATURES = f"""
WITH {ORDERS}
SELECT customer_id, ({_LAST_DAY} - max(order_date))::INT AS recency_days,
       count(*) AS sale_orders, sum(cents) / 100 AS revenue
FROM sales WHERE cents > 0 AND order_date <= {_LAST_DAY} GROUP BY customer_id"""
