"""Expected-result SQL (DuckDB dialect) stating what each report returns.

The tables are visible as views under their own names.  Tests run these
statements with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from cdrflow.plans.mediation_sql import CLEANED_CTES, DECODED_CTES
from cdrflow.plans.rating_sql import RATED_BODY, exact_sum_sql, rated_query

CUSTOMER_USAGE_SUMMARY_SQL = rated_query(
    f"""SELECT customer_id, product_code, count(*) AS records, {exact_sum_sql('billable_units')} AS units,
  coalesce({exact_sum_sql('cost')}, CAST(0 AS DOUBLE)) AS charged, count(*) FILTER (WHERE cost IS NULL) AS unpriced
FROM rated GROUP BY customer_id, product_code"""
)
REVENUE_BY_PLAN_PRODUCT_SQL = rated_query(
    f"""SELECT rate_plan_id, product_code, count(*) AS records, {exact_sum_sql('billable_units')} AS units,
  coalesce({exact_sum_sql('cost')}, CAST(0 AS DOUBLE)) AS revenue,
  count(*) FILTER (WHERE final_status = 'unmatched') AS unmatched
FROM rated GROUP BY rate_plan_id, product_code"""
)
REVENUE_BY_REGION_SQL = rated_query(
    f"""SELECT lower(regexp_replace(nfc_normalize(region), '^[\\s\\v\\pZ]+|[\\s\\v\\pZ]+$', '', 'g')) AS region, count(DISTINCT customer_id) AS customers,
  count(*) AS records, coalesce({exact_sum_sql('cost')}, CAST(0 AS DOUBLE)) AS revenue
FROM rated GROUP BY lower(regexp_replace(nfc_normalize(region), '^[\\s\\v\\pZ]+|[\\s\\v\\pZ]+$', '', 'g'))"""
)
DAILY_SERVICE_USAGE_SQL = rated_query(
    f"""SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS usage_date, record_type, count(*) AS records,
  {exact_sum_sql('billable_units')} AS units, coalesce({exact_sum_sql('cost')}, CAST(0 AS DOUBLE)) AS revenue,
  count(*) FILTER (WHERE final_status = 'unmatched') AS unmatched
FROM rated GROUP BY 1, 2"""
)
TOP_CUSTOMERS_BY_COST_SQL = rated_query(
    f"""SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, customer_id ASC) AS INTEGER) AS rank,
  customer_id, total_cost
FROM (SELECT customer_id, {exact_sum_sql('cost')} AS total_cost FROM rated GROUP BY customer_id)
WHERE total_cost IS NOT NULL
ORDER BY total_cost DESC, customer_id ASC LIMIT 100"""
)
UNMATCHED_USAGE_SQL = rated_query(
    f"""SELECT rate_plan_id, product_code, count(*) AS records, {exact_sum_sql('billable_units')} AS units,
  CASE WHEN NOT bool_or(in_catalog) THEN 'no_product' WHEN NOT bool_or(in_tariff) THEN 'no_tariff'
       ELSE 'incomplete_tariff' END AS cause
FROM rated WHERE final_status = 'unmatched' GROUP BY rate_plan_id, product_code"""
)
UPPER_TIER_USAGE_SQL = rated_query(
    f"""SELECT rate_plan_id, product_code, band, count(*) AS records, {exact_sum_sql('billable_units')} AS units
FROM (
  SELECT *, CASE WHEN billable_units <= free_units THEN 'allowance'
                 WHEN billable_units <= tier_threshold THEN 'first'
                 WHEN tier_threshold IS NOT NULL THEN 'upper' ELSE 'unknown' END AS band
  FROM rated WHERE rate_type = 'tiered'
) GROUP BY rate_plan_id, product_code, band"""
)
REPEATED_RECORD_IDS_SQL = """SELECT record_ID, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
  CASE WHEN count(*) = 1 THEN 'replay' ELSE 'conflict' END AS kind
FROM (SELECT record_ID, record_type, "timestamp", cell_id, technology, caller_id, callee_id, duration_sec,
             sender_id, receiver_id, user_id, data_volume_mb, session_duration_sec, product_code, rating_status,
             count(*) AS copies
      FROM cleaned_cdrs WHERE record_ID IS NOT NULL GROUP BY ALL)
GROUP BY record_ID HAVING sum(copies) >= 2"""

# Voice calls mediated from the messages and rated on their own.
VOICE_CALL_COSTS_SQL = (
    "WITH "
    + CLEANED_CTES
    + ",\nstore AS (SELECT * EXCLUDE (msg_offset) FROM cleaned WHERE record_type = 'voice'),"
    + RATED_BODY
    + """
SELECT record_ID, customer_id, callee_id, product_code, duration_sec, cost, final_status AS rating_status
FROM rated"""
)

LATE_ARRIVALS_SQL = f"""WITH {DECODED_CTES},
m AS (
  SELECT msg_offset, broker_ts FROM cdr_messages
), d AS (SELECT * FROM decoded)
SELECT CAST(timezone('UTC', m.broker_ts) AS DATE) AS arrival_date,
  CASE WHEN d."timestamp" IS NULL THEN 'no_timestamp'
       WHEN lag < 0 THEN 'future'
       WHEN lag < 3600000000 THEN 'under_1h'
       WHEN lag < 86400000000 THEN '1h_to_1d'
       WHEN lag < 604800000000 THEN '1d_to_7d'
       ELSE 'over_7d' END AS lag_band,
  count(*) AS messages,
  count(*) FILTER (WHERE CAST(d."timestamp" AS DATE) < CAST(timezone('UTC', m.broker_ts) AS DATE)) AS stale_on_arrival
FROM m JOIN d USING (msg_offset),
LATERAL (SELECT epoch_us(timezone('UTC', m.broker_ts)) - epoch_us(d."timestamp") AS lag)
GROUP BY 1, 2"""

HOT_ORIGINATORS_SQL = """WITH r AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS usage_date,
    CASE WHEN record_type = 'voice' THEN caller_id WHEN record_type = 'sms' THEN sender_id ELSE user_id END
      AS originator
  FROM cleaned_cdrs
), daily AS (
  SELECT usage_date, originator, count(*) AS records FROM r GROUP BY 1, 2
), totals AS (
  SELECT usage_date, count(*) AS day_records FROM r GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY usage_date ORDER BY records DESC, originator ASC NULLS LAST) AS rank
  FROM daily
)
SELECT usage_date, CAST(rank AS INTEGER) AS rank, originator, records,
  CAST(records AS DOUBLE) / day_records AS share
FROM ranked JOIN totals USING (usage_date) WHERE rank <= 10"""

MONTHLY_CUSTOMER_STATEMENT_SQL = rated_query(
    f"""SELECT CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS usage_month,
  customer_id, product_code, count(*) AS records, {exact_sum_sql('billable_units')} AS units,
  coalesce({exact_sum_sql('cost')}, CAST(0 AS DOUBLE)) AS charged, count(*) FILTER (WHERE cost IS NULL) AS unpriced
FROM rated GROUP BY 1, 2, 3"""
)

VOICE_DESTINATION_MIX_SQL = f"""WITH {CLEANED_CTES}
SELECT destination, count(*) AS calls, CAST(sum(duration_sec) AS BIGINT) AS seconds,
       count(DISTINCT caller_id) AS callers
FROM (
  SELECT caller_id, duration_sec,
    CASE WHEN callee_id = 'inconnu' THEN 'unknown'
         WHEN starts_with(callee_id, '212') THEN 'domestic'
         ELSE regexp_extract(callee_id, '^(966|971|33|34|39|44|49|81|1|7)') END AS destination
  FROM cleaned WHERE record_type = 'voice'
) GROUP BY destination"""

CELL_TECHNOLOGY_USAGE_SQL = f"""WITH {CLEANED_CTES}
SELECT cell_id, technology, count(*) AS records,
  CAST(coalesce(sum(duration_sec), 0) AS BIGINT) AS voice_seconds,
  coalesce(CAST(sum(TRY_CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE), CAST(0 AS DOUBLE)) AS data_mb,
  count(*) FILTER (WHERE record_type = 'sms') AS sms
FROM cleaned GROUP BY cell_id, technology"""

MONTHLY_BILL_SQL = rated_query(
    f"""SELECT usage_month, customer_id, rate_plan_id, product_code, records, units,
  CASE WHEN rate_type = 'flat' THEN
         CASE WHEN units <= free_units THEN CAST(0 AS DOUBLE) ELSE (units - free_units) * unit_price END
       WHEN rate_type = 'tiered' THEN
         CASE WHEN units <= free_units THEN CAST(0 AS DOUBLE)
              WHEN units <= tier_threshold THEN (units - free_units) * unit_price
              ELSE (tier_threshold - free_units) * unit_price + (units - tier_threshold) * tier_price END
  END AS monthly_cost,
  per_record_cost
FROM (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS usage_month,
    customer_id, rate_plan_id, product_code, rate_type, free_units, unit_price, tier_threshold, tier_price,
    count(*) AS records, {exact_sum_sql('billable_units')} AS units, {exact_sum_sql('cost')} AS per_record_cost
  FROM rated GROUP BY ALL
)"""
)
