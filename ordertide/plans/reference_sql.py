"""DuckDB statements that state what some queries return, used to test them.

Each statement runs over the tables registered as views under their own
names (``order_messages``, ``item_messages``, ``id_requests``, ``id_workers``).
The decoding step spells out the acceptance rules with DuckDB's JSON type
functions, independently of the Spark parser options.
"""

from __future__ import annotations

# Accepted sales orders, decoded with DuckDB's JSON functions, with business date.
SALES_ORDERS_CTE = """
WITH m AS (
  SELECT kafka_partition, kafka_offset, value, epoch_ms(kafka_ts) AS arrival_ms,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM order_messages
), f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.userId') END AS t_user,
    CASE WHEN is_obj THEN json_type(value, '$.itemId') END AS t_item,
    CASE WHEN is_obj THEN json_type(value, '$.price') END AS t_price,
    CASE WHEN is_obj THEN json_type(value, '$.count') END AS t_count,
    CASE WHEN is_obj THEN json_type(value, '$.time') END AS t_time
  FROM m
), c AS (
  SELECT *,
    CASE WHEN t_user IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.userId') AS HUGEINT) END AS h_user,
    CASE WHEN t_item IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.itemId') AS HUGEINT) END AS h_item,
    CASE WHEN t_count IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.count') AS HUGEINT) END AS h_count,
    CASE WHEN t_time IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.time') AS HUGEINT) END AS h_time,
    CASE WHEN t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS d_price
  FROM f
), r AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'not_json'
    WHEN (t_user IS NOT NULL AND t_user <> 'NULL' AND (h_user IS NULL OR h_user > 9223372036854775807))
      OR (t_item IS NOT NULL AND t_item <> 'NULL' AND (h_item IS NULL OR h_item > 9223372036854775807))
      OR (t_time IS NOT NULL AND t_time <> 'NULL' AND (h_time IS NULL OR h_time > 9223372036854775807))
      OR (t_count IS NOT NULL AND t_count <> 'NULL' AND (h_count IS NULL OR h_count NOT BETWEEN -2147483648 AND 2147483647))
      OR (t_price IS NOT NULL AND t_price <> 'NULL' AND d_price IS NULL)
      THEN 'bad_type'
    WHEN coalesce(t_user, 'NULL') = 'NULL' OR coalesce(t_time, 'NULL') = 'NULL' OR coalesce(t_price, 'NULL') = 'NULL'
      THEN 'missing_field'
  END AS reason
  FROM c
), o AS (
  SELECT kafka_partition, kafka_offset, CAST(h_user AS BIGINT) AS user_id, CAST(h_item AS BIGINT) AS item_id,
         d_price AS price, CAST(h_count AS BIGINT) AS qty, CAST(h_time AS BIGINT) AS event_ms, arrival_ms,
         strftime(DATE '1970-01-01' + CAST(floor((CAST(h_time AS BIGINT) + 28800000) / 86400000.0) AS INTEGER), '%Y-%m-%d') AS order_date
  FROM r WHERE reason IS NULL
)
"""

DECODE_ORDER_MESSAGES_SQL = SALES_ORDERS_CTE + """
SELECT kafka_partition, kafka_offset, user_id, item_id, price, qty, event_ms, arrival_ms FROM o
"""

REJECT_ORDER_MESSAGES_SQL = SALES_ORDERS_CTE + """
SELECT kafka_partition, kafka_offset, value, reason FROM r WHERE reason IS NOT NULL
"""

DAILY_METRICS_SQL = SALES_ORDERS_CTE + """
SELECT order_date, CAST(sum(CAST(round(price, 2) AS DECIMAL(38, 2))) AS DOUBLE) AS gmv,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM o GROUP BY order_date
"""

BUYER_SUMMARY_SQL = SALES_ORDERS_CTE + """
SELECT user_id, count(*) AS orders, CAST(sum(CAST(round(price, 2) AS DECIMAL(38, 2))) AS DOUBLE) AS gmv,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM o GROUP BY user_id
"""

LATE_ORDER_TOTALS_SQL = SALES_ORDERS_CTE + """
, l AS (
  SELECT *, strftime(DATE '1970-01-01' + CAST(floor((arrival_ms + 28800000) / 86400000.0) AS INTEGER), '%Y-%m-%d') > order_date AS late
  FROM o
)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       CAST(coalesce(sum(CAST(round(price, 2) AS DECIMAL(38, 2))) FILTER (WHERE late), 0) AS DOUBLE) AS late_gmv,
       max(arrival_ms - event_ms) FILTER (WHERE late) AS max_lateness_ms
FROM l GROUP BY order_date
"""

RUNNING_DAILY_METRICS_SQL = SALES_ORDERS_CTE + """
, t AS (SELECT *, (arrival_ms // 4000 + 1) * 4000 AS tick_ms FROM o),
g AS (SELECT order_date, tick_ms, sum(CAST(round(price, 2) AS DECIMAL(38, 2))) AS g FROM t GROUP BY ALL),
n AS (
  SELECT order_date, tick_ms, count(*) AS n
  FROM (SELECT order_date, user_id, min(tick_ms) AS tick_ms FROM t GROUP BY ALL) GROUP BY ALL
)
SELECT g.order_date, g.tick_ms,
       CAST(sum(g.g) OVER w AS DOUBLE) AS gmv,
       CAST(sum(coalesce(n.n, 0)) OVER w AS BIGINT) AS buyers
FROM g LEFT JOIN n USING (order_date, tick_ms)
WINDOW w AS (PARTITION BY g.order_date ORDER BY g.tick_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Accepted item orders under the item format (count 64-bit; itemId and count required).
ITEM_ORDERS_CTE = """
WITH m AS (
  SELECT kafka_partition, kafka_offset, value, epoch_ms(kafka_ts) AS arrival_ms,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM item_messages
), f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.userId') END AS t_user,
    CASE WHEN is_obj THEN json_type(value, '$.itemId') END AS t_item,
    CASE WHEN is_obj THEN json_type(value, '$.price') END AS t_price,
    CASE WHEN is_obj THEN json_type(value, '$.count') END AS t_count,
    CASE WHEN is_obj THEN json_type(value, '$.timeStamp') END AS t_time
  FROM m
), c AS (
  SELECT *,
    CASE WHEN t_user IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.userId') AS HUGEINT) END AS h_user,
    CASE WHEN t_item IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.itemId') AS HUGEINT) END AS h_item,
    CASE WHEN t_count IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.count') AS HUGEINT) END AS h_count,
    CASE WHEN t_time IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.timeStamp') AS HUGEINT) END AS h_time,
    CASE WHEN t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS d_price
  FROM f
), r AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'not_json'
    WHEN (t_user IS NOT NULL AND t_user <> 'NULL' AND (h_user IS NULL OR h_user > 9223372036854775807))
      OR (t_item IS NOT NULL AND t_item <> 'NULL' AND (h_item IS NULL OR h_item > 9223372036854775807))
      OR (t_time IS NOT NULL AND t_time <> 'NULL' AND (h_time IS NULL OR h_time > 9223372036854775807))
      OR (t_count IS NOT NULL AND t_count <> 'NULL' AND (h_count IS NULL OR h_count > 9223372036854775807))
      OR (t_price IS NOT NULL AND t_price <> 'NULL' AND d_price IS NULL)
      THEN 'bad_type'
    WHEN coalesce(t_item, 'NULL') = 'NULL' OR coalesce(t_count, 'NULL') = 'NULL' THEN 'missing_field'
  END AS reason
  FROM c
), o AS (
  SELECT kafka_partition, kafka_offset, CAST(h_user AS BIGINT) AS user_id, CAST(h_item AS BIGINT) AS item_id,
         d_price AS price, CAST(h_count AS BIGINT) AS qty, CAST(h_time AS BIGINT) AS event_ms, arrival_ms
  FROM r WHERE reason IS NULL
)
"""

DECODE_ITEM_MESSAGES_SQL = ITEM_ORDERS_CTE + """
SELECT kafka_partition, kafka_offset, user_id, item_id, price, qty, event_ms, arrival_ms FROM o
"""

ITEM_UNITS_PER_PANE_SQL = ITEM_ORDERS_CTE + """
SELECT item_id, (arrival_ms // 5000 + 1) * 5000 AS pane_end_ms, CAST(sum(qty) AS BIGINT) AS qty FROM o GROUP BY ALL
"""

ITEM_DAILY_UNITS_SQL = ITEM_ORDERS_CTE + """
SELECT item_id, strftime(DATE '1970-01-01' + CAST(floor((arrival_ms + 28800000) / 86400000.0) AS INTEGER), '%Y-%m-%d') AS arrival_date,
       count(*) AS orders, CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT user_id) AS buyers
FROM o GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM order_messages
  UNION SELECT DISTINCT topic, kafka_partition, kafka_offset FROM item_messages
), n AS (
  SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt FROM t
)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt > kafka_offset + 1
"""

DUPLICATE_PAYLOADS_SQL = """
WITH t AS (
  SELECT topic, value, epoch_ms(kafka_ts) AS a FROM order_messages
  UNION ALL SELECT topic, value, epoch_ms(kafka_ts) FROM item_messages
)
SELECT topic, value, count(*) AS copies, min(a) AS first_arrival_ms, max(a) AS last_arrival_ms
FROM t WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

INVALID_ID_REQUESTS_SQL = """
SELECT request_seq, host, CASE
  WHEN dc NOT BETWEEN 0 AND 31 OR machine NOT BETWEEN 0 AND 31 THEN 'bad_worker'
  WHEN ms IS NULL THEN 'no_time'
  WHEN ms < 1480166465631 OR ms >= 1480166465631 + 2199023255552 THEN 'time_range'
END AS reason
FROM id_requests
WHERE reason IS NOT NULL
"""

ASSIGN_IDS_SQL = """
WITH v AS (
  SELECT * FROM id_requests
  WHERE dc BETWEEN 0 AND 31 AND machine BETWEEN 0 AND 31 AND ms IS NOT NULL
    AND ms >= 1480166465631 AND ms < 1480166465631 + 2199023255552
), n AS (
  SELECT *, row_number() OVER (PARTITION BY dc, machine ORDER BY ms, request_seq) - 1 AS i FROM v
), s AS (
  SELECT *, i + max((ms - 1480166465631) * 4096 - i) OVER (
    PARTITION BY dc, machine ORDER BY ms, request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS slot
  FROM n
)
SELECT request_seq, ((slot // 4096) << 22) | (dc << 17) | (machine << 12) | (slot % 4096) AS id FROM s
"""

CLOCK_REGRESSIONS_SQL = """
WITH v AS (
  SELECT * FROM id_requests
  WHERE dc BETWEEN 0 AND 31 AND machine BETWEEN 0 AND 31 AND ms IS NOT NULL
    AND ms >= 1480166465631 AND ms < 1480166465631 + 2199023255552
), p AS (
  SELECT *, max(ms) OVER (PARTITION BY dc, machine ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ms
  FROM v
)
SELECT request_seq, dc, machine, ms, prior_max_ms FROM p WHERE ms < prior_max_ms
"""

SHARED_WORKER_IDS_SQL = """
WITH h AS (
  SELECT DISTINCT host, dc, machine FROM (SELECT host, dc, machine FROM id_workers UNION ALL SELECT host, dc, machine FROM id_requests)
), s AS (
  SELECT dc, machine, list_sort(list(host)) AS hosts FROM h GROUP BY ALL HAVING count(*) >= 2
)
SELECT s.dc, s.machine, s.hosts, (SELECT count(*) FROM id_requests r WHERE r.dc = s.dc AND r.machine = s.machine) AS requests
FROM s
"""

ORACLES = {
    "decode_order_messages": DECODE_ORDER_MESSAGES_SQL,
    "reject_order_messages": REJECT_ORDER_MESSAGES_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "buyer_summary": BUYER_SUMMARY_SQL,
    "late_order_totals": LATE_ORDER_TOTALS_SQL,
    "running_daily_metrics": RUNNING_DAILY_METRICS_SQL,
    "decode_item_messages": DECODE_ITEM_MESSAGES_SQL,
    "item_units_per_pane": ITEM_UNITS_PER_PANE_SQL,
    "item_daily_units": ITEM_DAILY_UNITS_SQL,
    "invalid_id_requests": INVALID_ID_REQUESTS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "clock_regressions": CLOCK_REGRESSIONS_SQL,
    "shared_worker_ids": SHARED_WORKER_IDS_SQL,
}
