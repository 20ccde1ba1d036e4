"""What the live reports hold once every message has come in (DuckDB dialect).

They read ``mediated``: the records that mediation keeps, with ``msg_offset`` and ``broker_ts`` of their messages.
"""

# priced: mediated records of eligible customers with their cost.
SPEND_ALERTS_SQL = """
WITH sums AS (
  SELECT date_trunc('month', "timestamp")::DATE AS month, customer_id, msg_offset,
         sum(coalesce(cost, 0)) OVER (
           PARTITION BY date_trunc('month', "timestamp"), customer_id ORDER BY msg_offset
         ) AS charges
  FROM priced
)
SELECT month, customer_id, min(msg_offset) AS msg_offset, arg_min(charges, msg_offset) AS charges
FROM sums WHERE charges > 50.00001 GROUP BY month, customer_id
"""

LIVE_CELL_LOAD_SQL = """
SELECT cell_id, time_bucket(INTERVAL 15 MINUTES, "timestamp") AS quarter_start,
       count(*) FILTER (broker_ts >= "timestamp" AND broker_ts <= "timestamp" + INTERVAL 1 HOUR) AS records,
       count(*) FILTER (broker_ts > "timestamp" + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (broker_ts < "timestamp") AS ahead
FROM mediated GROUP BY ALL
"""

CALL_BACKS_SQL = """
WITH timely AS (
  SELECT * FROM mediated WHERE broker_ts >= "timestamp" AND broker_ts <= "timestamp" + INTERVAL 1 HOUR
)
SELECT c.msg_offset, c.caller_id, c.callee_id, c."timestamp" AS called_at, count(*) AS texts,
       arg_max(t.msg_offset, (t."timestamp", t.msg_offset)) AS text_offset
FROM timely c JOIN timely t
  ON c.record_type = 'voice' AND t.record_type = 'sms' AND c.caller_id = t.receiver_id AND c.callee_id = t.sender_id
 AND c."timestamp" > t."timestamp" AND c."timestamp" <= t."timestamp" + INTERVAL 10 MINUTES
GROUP BY ALL
"""
