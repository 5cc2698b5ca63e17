"""Reference SQL for the expected results of the queries in `bronze`."""

from orderlake.queries.shared_sql import FEED_COLUMNS

_HEADER = f"""'{FEED_COLUMNS.replace(" ", "")}'"""


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


PARSED_LINES = rf"""split AS (
    SELECT *, string_split(lower(header), ',') AS names,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(
                   CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS fields
    FROM landing_lines JOIN landing_files USING (file_name) WHERE trim(line, ' ') <> ''),
typed AS (
    SELECT seq, file_name, line, source_system, arrived_at, names,
           lower(header) = {_HEADER} AS declared,
           len(fields) AS field_count, len(fields) <> len(names) AS wrong_width,
           {_field_sql("order_id")} AS order_id, {_field_sql("customer_id")} AS customer_id,
           {_field_sql("product_id")} AS product_id, {_field_sql("order_status")} AS order_status,
           {_field_sql("region")} AS region, {_field_sql("sales_channel")} AS sales_channel,
           {_field_sql("order_amount")} AS amount_text, {_field_sql("order_date")} AS date_text,
           CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)|NaN')
                THEN amount_text::DOUBLE END AS order_amount,
           CASE WHEN strftime(try_cast(date_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_text
                THEN date_text::TIMESTAMP END AS order_date
    FROM split),
parsed AS (
    SELECT *, amount_text IS NOT NULL AND order_amount IS NULL AS bad_amount,
           date_text IS NOT NULL AND order_date IS NULL AS bad_date,
           CASE WHEN wrong_width OR bad_amount OR bad_date THEN line END AS _corrupt_record
    FROM typed)"""

AMOUNT_FROM_TEXT = r"""CASE WHEN regexp_full_match(trim(order_amount, ' '), '-?[0-9]+(\.[0-9]+)?')
    THEN trim(order_amount, ' ')::DOUBLE END"""

INGESTED_ROWS = f"""
WITH {PARSED_LINES}
SELECT {FEED_COLUMNS}, _corrupt_record, source_system AS _source_system,
       arrived_at AS _ingestion_timestamp, arrived_at::DATE AS _ingestion_date,
       string_split(file_name, '/')[-1] AS _source_file
FROM parsed WHERE declared"""

ROWS_INGESTED_BY_NAME = f"""
WITH {PARSED_LINES}
SELECT {FEED_COLUMNS}, sales_channel, _corrupt_record, arrived_at::DATE AS _ingestion_date,
       file_name AS _source_file
FROM parsed WHERE list_contains(names, 'order_id')"""

ROWS_PER_FILE = f"""
WITH {PARSED_LINES}
SELECT file_name, coalesce(lower(header) = {_HEADER}, false) AS accepted,
       count(seq) AS bronze_rows, count(_corrupt_record) AS corrupt_rows
FROM landing_files LEFT JOIN (FROM parsed WHERE declared) USING (file_name)
GROUP BY ALL"""

_RECOVERED_TIMES = ", ".join(
    f"if(strftime(try_strptime(f[6], {fmt}), {fmt}) = f[6], try_strptime(f[6], {fmt}), NULL)"
    for fmt in (
        "'%Y-%m-%d %H:%M:%S'",
        "'%Y-%m-%dT%H:%M:%S'",
        "'%Y-%m-%d'",
        "'%d/%m/%Y %H:%M'",
    )
)
_RECOVERED_VALUES = ", ".join(
    f"if(outcome = 'RECOVERED', {value}, NULL) AS {name}"
    for name, value in zip(
        FEED_COLUMNS.split(", "),
        ["f[1]", "f[2]", "f[3]", "amount", "f[5]", "placed", "f[7]"],
    )
)

REPARSED_LINES = rf"""
WITH split AS (
    SELECT seq, _ingestion_date, _source_file,
           list_transform(
               if(contains(_corrupt_record, ','),
                  regexp_extract_all(_corrupt_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                  regexp_extract_all(_corrupt_record || ';', '("(?:[^"]|"")*"|[^;]*);', 1)),
               lambda x: nullif(
                   CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM bronze_orders WHERE _corrupt_record IS NOT NULL),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[4], '-?\d+(\.\d+)?|NaN') THEN f[4]::DOUBLE END AS amount,
           coalesce({_RECOVERED_TIMES}) AS placed,
           CASE WHEN len(f) < 7 THEN 'TOO_SHORT'
                WHEN f[4] IS NOT NULL AND amount IS NULL THEN 'BAD_AMOUNT'
                WHEN f[6] IS NOT NULL AND placed IS NULL THEN 'BAD_DATE'
                ELSE 'RECOVERED' END AS outcome
    FROM split)
SELECT seq, outcome, {_RECOVERED_VALUES}, _ingestion_date, _source_file FROM typed"""

HEADER_CHECK_RESULTS = f"""
WITH headers AS (
    SELECT file_name, string_split({_HEADER}, ',') AS declared,
           CASE WHEN header <> '' THEN string_split(lower(header), ',') ELSE [] END AS found
    FROM landing_files),
compared AS (
    SELECT *, list_sort(list_filter(declared, lambda n: NOT list_contains(found, n))) AS missing,
           list_sort(list_distinct(list_filter(found, lambda n: NOT list_contains(declared, n))))
               AS added
    FROM headers)
SELECT file_name,
       CASE WHEN found = declared THEN 'MATCH' WHEN len(missing) > 0 THEN 'MISSING'
            WHEN len(added) > 0 THEN 'ADDED' ELSE 'REORDERED' END AS verdict,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(added, ','), '') AS added_columns,
       (SELECT count(*) FROM landing_lines l
        WHERE l.file_name = c.file_name AND trim(line, ' ') <> '') AS data_lines
FROM compared c"""

PARSE_ERRORS = f"""
WITH {PARSED_LINES}
SELECT seq, file_name, error, bad_value, field_count::INT AS field_count FROM (
    SELECT *, 'FIELD_COUNT' AS error, line AS bad_value FROM parsed WHERE wrong_width
    UNION ALL SELECT *, 'BAD_AMOUNT', amount_text FROM parsed WHERE bad_amount AND NOT wrong_width
    UNION ALL SELECT *, 'BAD_DATE', date_text FROM parsed WHERE bad_date AND NOT wrong_width)
WHERE declared"""

RESENT_FILES = """
WITH numbered AS (
    SELECT file_name, row_number() OVER (PARTITION BY line ORDER BY arrived_at, file_name) AS copy
    FROM landing_lines JOIN landing_files USING (file_name) WHERE trim(line, ' ') <> '')
SELECT file_name, source_system, count(copy) AS data_lines, count(*) FILTER (copy = 1) AS new_lines,
       count(*) FILTER (copy > 1) AS repeated_lines, coalesce(min(copy) > 1, false) AS is_resend
FROM landing_files LEFT JOIN numbered USING (file_name) GROUP BY ALL"""


def _describe_table_sql(table: str) -> str:
    return f"""
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS type, filled
    FROM (DESCRIBE {table})
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE filled) USING (column_name)"""


SCHEMA_DRIFT = f"""
SELECT column_name, a.type AS old_type, b.type AS new_type,
       CASE WHEN a.type IS NULL THEN 'ADDED' WHEN b.type IS NULL THEN 'REMOVED'
            WHEN a.type <> b.type THEN 'RETYPED' ELSE 'SAME' END AS change,
       a.filled AS old_filled, b.filled AS new_filled
FROM ({_describe_table_sql("bronze_orders")}) a
FULL JOIN ({_describe_table_sql("bronze_orders_v2")}) b USING (column_name)"""

EVOLVED_BRONZE = f"""
FROM bronze_orders
UNION ALL BY NAME
SELECT * REPLACE ({AMOUNT_FROM_TEXT} AS order_amount), order_amount AS order_amount_text
FROM bronze_orders_v2"""
