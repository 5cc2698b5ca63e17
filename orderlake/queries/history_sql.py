"""Reference SQL for the expected results of the queries in `history`."""

from orderlake.queries.shared_sql import (
    CLEAN,
    VERSION_RANKING,
    NEWEST_FIRST,
    OPEN_END_DATE,
    ORDERS,
    RUN_TIME,
)

DAILY_UPDATES = """
    FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY seq DESC) = 1"""


def build_scd2_sql(
    source_sql: str, key: str, date_col: str, tracked_cols: str, attribute_cols: str
) -> str:
    """Build SCD2 SQL that starts a new version for each record that changes `tracked_cols`."""
    window = f"(PARTITION BY {key} ORDER BY {date_col})"
    return f"""
SELECT {key}, {attribute_cols}, {date_col} AS valid_from,
       lead({date_col}, 1, {OPEN_END_DATE}) OVER {window} AS valid_to,
       lead({date_col}) OVER {window} IS NULL AS is_current
FROM (FROM ({source_sql}) QUALIFY ({tracked_cols}) IS DISTINCT FROM lag(({tracked_cols})) OVER {window})"""


CLASSIFIED_UPDATES = """
WITH batch AS (
    FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1),
compared AS (
    SELECT u.customer_id, u.customer_name, u.city, u.segment, count(d.customer_id) > 0 AS known,
           bool_or(d.customer_name IS DISTINCT FROM u.customer_name) AS other_name,
           bool_or(d.city IS DISTINCT FROM u.city) AS other_city
    FROM batch u LEFT JOIN dim_customer d ON d.customer_id = u.customer_id AND d.is_current
    GROUP BY ALL)
SELECT customer_id, customer_name, city, segment,
       CASE WHEN NOT known THEN 'NEW' WHEN other_name OR other_city THEN 'CHANGED'
            ELSE 'UNCHANGED' END AS _change_type,
       known AND other_name AS name_changed, known AND other_city AS city_changed
FROM compared"""

MERGED_DIMENSION = f"""
WITH dated AS (
    SELECT *, (SELECT max(effective_date) FROM customer_updates) AS day
    FROM ({CLASSIFIED_UPDATES}) WHERE _change_type <> 'UNCHANGED'),
accepted AS (
    FROM dated u ANTI JOIN dim_customer d
      ON d.customer_id = u.customer_id AND is_current AND valid_from > day)
SELECT d.* REPLACE (coalesce(day, valid_to) AS valid_to, is_current AND day IS NULL AS is_current,
                    if(day IS NULL, _scd_updated_at, {RUN_TIME}) AS _scd_updated_at)
FROM dim_customer d LEFT JOIN accepted a ON a.customer_id = d.customer_id AND is_current
UNION ALL
SELECT customer_id, customer_name, city, segment, day, {OPEN_END_DATE}, true, {RUN_TIME} FROM accepted"""

DIMENSION_AFTER_SNAPSHOT = f"""
WITH listed AS ({CLASSIFIED_UPDATES.replace("customer_updates", "customer_snapshot")}),
verdicts AS (
    FROM listed WHERE _change_type <> 'UNCHANGED'
    UNION ALL BY NAME
    SELECT DISTINCT customer_id, 'REMOVED' AS _change_type
    FROM dim_customer ANTI JOIN listed USING (customer_id)
    WHERE is_current AND EXISTS (FROM listed)),
dated AS (SELECT *, (SELECT max(snapshot_date) FROM customer_snapshot) AS day FROM verdicts),
accepted AS (
    FROM dated u ANTI JOIN dim_customer d
      ON d.customer_id = u.customer_id AND is_current AND valid_from > day)
SELECT d.* REPLACE (coalesce(day, valid_to) AS valid_to, is_current AND day IS NULL AS is_current,
                    if(day IS NULL, _scd_updated_at, {RUN_TIME}) AS _scd_updated_at)
FROM dim_customer d LEFT JOIN accepted a ON a.customer_id = d.customer_id AND is_current
UNION ALL
SELECT customer_id, customer_name, city, segment, day, {OPEN_END_DATE}, true, {RUN_TIME}
FROM accepted WHERE _change_type <> 'REMOVED'"""

MISSED_CHANGES = """
WITH known AS (
    SELECT customer_id, customer_name, city
    FROM (FROM customer_updates UNION ALL BY NAME FROM dim_customer WHERE is_current)
    WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC NULLS LAST,
        valid_from DESC, customer_name DESC NULLS LAST, city DESC NULLS LAST)),
exported AS (
    FROM customer_snapshot WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC))
SELECT customer_id,
       CASE WHEN k.customer_id IS NULL THEN 'NEW' WHEN e.customer_id IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS finding,
       k.customer_name AS known_customer_name, e.customer_name AS exported_customer_name,
       k.city AS known_city, e.city AS exported_city
FROM known k FULL JOIN exported e USING (customer_id)
WHERE k.customer_id IS DISTINCT FROM e.customer_id OR k.city IS DISTINCT FROM e.city
   OR k.customer_name IS DISTINCT FROM e.customer_name"""

# The recursive CTE applies each customer's updates in order; `held` is the last accepted update.
REPLAYED_DIMENSION = f"""
WITH RECURSIVE steps AS (
    SELECT u.customer_id, u.customer_name, u.city, u.segment, effective_date,
           row_number() OVER (PARTITION BY u.customer_id ORDER BY effective_date) AS step,
           count(d.customer_id) = 0 OR (
               max(valid_from) <= effective_date
               AND bool_or(d.customer_name IS DISTINCT FROM u.customer_name
                           OR d.city IS DISTINCT FROM u.city)) AS beats_stored
    FROM ({DAILY_UPDATES}) u
    LEFT JOIN dim_customer d ON d.customer_id = u.customer_id AND d.is_current
    GROUP BY 1, 2, 3, 4, 5),
replayed AS (
    SELECT DISTINCT customer_id, 0::BIGINT AS step, false AS accepted, NULL::VARCHAR[] AS held
    FROM steps
    UNION ALL
    SELECT s.customer_id, s.step,
           if(held IS NULL, beats_stored, held IS DISTINCT FROM [customer_name, city]) AS taken,
           CASE WHEN taken THEN [customer_name, city] ELSE held END
    FROM replayed r JOIN steps s ON s.customer_id = r.customer_id AND s.step = r.step + 1),
added AS (FROM steps JOIN replayed USING (customer_id, step) WHERE accepted),
closing AS (SELECT customer_id, min(effective_date) AS day FROM added GROUP BY ALL)
SELECT d.customer_id, customer_name, city, segment, valid_from,
       coalesce(day, valid_to) AS valid_to, is_current AND day IS NULL AS is_current
FROM dim_customer d LEFT JOIN closing c ON c.customer_id = d.customer_id AND is_current
UNION ALL
SELECT customer_id, customer_name, city, segment, effective_date,
       lead(effective_date, 1, {OPEN_END_DATE}) OVER w, lead(effective_date) OVER w IS NULL
FROM added WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)"""

_CHANGE_RECORDS = f"""
    FROM (FROM dim_customer
          UNION ALL BY NAME
          SELECT *, effective_date AS valid_from FROM customer_updates
          WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from
        ORDER BY seq DESC NULLS LAST, {VERSION_RANKING}) = 1"""

DIMENSION_WITH_BACKDATED_UPDATES = build_scd2_sql(
    _CHANGE_RECORDS,
    "customer_id",
    "valid_from",
    "customer_name, city",
    "customer_name, city",
)

_DAILY_ORDERS = f"""
    WITH {CLEAN} FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY order_id, _ingestion_date ORDER BY {NEWEST_FIRST}) = 1"""

ORDER_HISTORY = build_scd2_sql(
    _DAILY_ORDERS,
    "order_id",
    "_ingestion_date",
    "order_status, order_amount, region",
    "customer_id, order_status, order_amount, region",
)

REPAIRED_DIMENSION = f"""
WITH edges AS (
    SELECT DISTINCT customer_id, unnest([valid_from, valid_to]) AS day FROM dim_customer),
pieces AS (
    SELECT e.customer_id, day, valid_from IS NOT NULL AS covered, customer_name, city
    FROM edges e LEFT JOIN dim_customer d
      ON d.customer_id = e.customer_id AND valid_from <= day AND day < valid_to
    QUALIFY row_number() OVER (PARTITION BY e.customer_id, day ORDER BY {VERSION_RANKING}) = 1),
runs AS (
    FROM pieces
    QUALIFY (covered, customer_name, city) IS DISTINCT FROM
            lag((covered, customer_name, city)) OVER (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, customer_name, city, day AS valid_from,
       lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to,
       valid_to = {OPEN_END_DATE} AS is_current
FROM runs QUALIFY covered"""

DIMENSION_WITH_INFERRED_MEMBERS = f"""
WITH {ORDERS},
early AS (
    SELECT o.customer_id, min(day) AS first_day
    FROM (SELECT customer_id, least(order_date::DATE, _ingestion_date) AS day FROM orders) o
    ANTI JOIN dim_customer d ON d.customer_id = o.customer_id AND valid_from <= day
    GROUP BY ALL)
SELECT *, false AS is_inferred FROM dim_customer
UNION ALL BY NAME
SELECT customer_id, first_day AS valid_from, coalesce(min(d.valid_from), {OPEN_END_DATE}) AS valid_to,
       count(d.valid_from) = 0 AS is_current, true AS is_inferred
FROM early LEFT JOIN dim_customer d USING (customer_id) GROUP BY customer_id, first_day"""

CUSTOMERS_AS_OF_DATE = f"""
SELECT customer_id, customer_name, city, segment, valid_from, valid_to,
       count(*) OVER (PARTITION BY customer_id) AS covering_rows
FROM dim_customer WHERE valid_from <= DATE '2025-03-15' AND DATE '2025-03-15' < valid_to
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY {VERSION_RANKING}, segment DESC NULLS LAST) = 1"""

ORDERS_WITH_VERSION = f"""
WITH {ORDERS}
SELECT order_id, o.customer_id, order_date, order_amount, valid_from IS NOT NULL AS matched,
       customer_name, city, valid_from
FROM orders o LEFT JOIN dim_customer d ON d.customer_id = o.customer_id
 AND valid_from <= order_date::DATE AND order_date::DATE < valid_to
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {VERSION_RANKING}) = 1"""

HISTORY_INTEGRITY_VIOLATIONS = f"""
WITH reaches AS (
    SELECT *, valid_from < valid_to AS proper,
           max(valid_to) OVER (
               PARTITION BY customer_id, valid_from < valid_to ORDER BY valid_from, valid_to
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM dim_customer)
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (valid_to < valid_from) AS inverted_rows,
       count(*) FILTER (is_current <> (valid_to = {OPEN_END_DATE})) AS flag_errors,
       count(*) FILTER (proper AND valid_from < reach) AS overlap_rows,
       count(*) FILTER (proper AND valid_from > reach) AS gap_rows
FROM reaches GROUP BY customer_id
HAVING current_rows <> 1 OR inverted_rows + flag_errors + overlap_rows + gap_rows > 0"""

CHANGE_LOG = f"""
WITH kept AS (
    FROM dim_customer WHERE valid_from < valid_to
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY {VERSION_RANKING}) = 1),
cells AS (
    SELECT customer_id, valid_from, unnest(['customer_name', 'city']) AS column_name,
           unnest([customer_name, city]) AS new_value
    FROM kept)
SELECT customer_id, valid_from AS changed_on, column_name, lag(new_value) OVER w AS old_value,
       new_value, (valid_from - lag(valid_from) OVER w)::INT AS days_since_previous
FROM cells WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY valid_from)
QUALIFY days_since_previous IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

CITY_HEADCOUNT = f"""
WITH days AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-08-01', INTERVAL 1 MONTH))::DATE
        AS day),
present AS (
    SELECT customer_id, day, city
    FROM days JOIN dim_customer ON valid_from <= day AND day < valid_to
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY {VERSION_RANKING}) = 1),
moves AS (
    SELECT b.day, a.city AS origin, b.city AS destination
    FROM present a JOIN present b
      ON a.customer_id = b.customer_id AND (a.day + INTERVAL 1 MONTH)::DATE = b.day
    WHERE a.city IS DISTINCT FROM b.city)
SELECT day AS snapshot_date, city, count(*) FILTER (kind = 'present') AS customers,
       count(*) FILTER (kind = 'in') AS moved_in, count(*) FILTER (kind = 'out') AS moved_out
FROM (SELECT day, city, 'present' AS kind FROM present
      UNION ALL SELECT day, destination, 'in' FROM moves
      UNION ALL SELECT day, origin, 'out' FROM moves)
GROUP BY ALL"""
