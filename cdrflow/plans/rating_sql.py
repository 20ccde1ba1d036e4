"""Expected-result SQL (DuckDB dialect) stating what each rating and report query returns.

The tables are visible as views under their own names.  Tests run these
statements with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations


# Rated store: every cleaned record of an eligible customer, with lookups,
# units, cost, the final status and the original (literal) status.
RATED_BODY = """
cdrs AS (
  SELECT *, CASE WHEN record_type = 'voice' THEN caller_id WHEN record_type = 'sms' THEN sender_id
                 ELSE user_id END AS customer_id
  FROM store
),
eligible AS (
  SELECT customer_id, rate_plan_id, region FROM subscribers
  WHERE status = 'active' AND subscription_type = 'postpaid'
),
means AS (
  SELECT user_id AS customer_id,
         CAST(sum(TRY_CAST(data_volume_mb AS DECIMAL(38,2))) AS DOUBLE) / count(TRY_CAST(data_volume_mb AS DECIMAL(38,2))) AS user_mean_mb
  FROM store WHERE record_type = 'data' GROUP BY user_id
),
joined AS (
  SELECT c.*, e.rate_plan_id, e.region, m.user_mean_mb, p.rate_type, p.unit,
         p.product_code IS NOT NULL AS in_catalog,
         t.unit_price, t.free_units, t.tier_threshold, t.tier_price, t.rate_plan_id IS NOT NULL AS in_tariff
  FROM cdrs c
  JOIN eligible e ON e.customer_id = c.customer_id
  LEFT JOIN means m ON m.customer_id = c.customer_id
  LEFT JOIN product_catalog p ON p.product_code = c.product_code
  LEFT JOIN rate_plans t ON t.rate_plan_id = e.rate_plan_id AND t.product_code = c.product_code
),
units AS (
  SELECT *, coalesce(data_volume_mb, user_mean_mb, CAST(0 AS DOUBLE)) AS imputed_mb,
    CASE WHEN record_type = 'voice' THEN CAST(greatest(coalesce(duration_sec, 0), 0) AS DOUBLE)
         WHEN record_type = 'sms' THEN CAST(1 AS DOUBLE)
         ELSE coalesce(data_volume_mb, user_mean_mb, CAST(0 AS DOUBLE)) END AS billable_units
  FROM joined
),
priced AS (
  SELECT *,
    CASE WHEN rate_type = 'flat' THEN
           CASE WHEN billable_units <= free_units THEN CAST(0 AS DOUBLE)
                ELSE (billable_units - free_units) * unit_price END
         WHEN rate_type = 'tiered' THEN
           CASE WHEN billable_units <= free_units THEN CAST(0 AS DOUBLE)
                WHEN billable_units <= tier_threshold THEN (billable_units - free_units) * unit_price
                ELSE (tier_threshold - free_units) * unit_price + (billable_units - tier_threshold) * tier_price END
    END AS cost
  FROM units
),
rated AS (
  SELECT *, rating_status AS stored_status,
    CASE WHEN cost IS NULL THEN 'unmatched' WHEN rating_status = 'needs_review' THEN 'imputed'
         ELSE 'rated' END AS final_status,
    CASE WHEN data_volume_mb IS NULL OR duration_sec IS NULL THEN 'imputed'
         WHEN cost IS NULL THEN 'unmatched' ELSE 'rated' END AS literal_status
  FROM priced
)"""

RATED_CTES = "store AS (SELECT * FROM cleaned_cdrs)," + RATED_BODY


def rated_query(select: str) -> str:
    return f"WITH {RATED_CTES}\n{select}"


def exact_sum_sql(col: str) -> str:
    return f"CAST(sum(TRY_CAST({col} AS DECIMAL(38,9))) AS DOUBLE)"


RATED_OUT = "record_ID, customer_id, product_code, billable_units, unit_price, cost"

RATE_CDRS_SQL = rated_query(f"SELECT {RATED_OUT}, final_status AS rating_status FROM rated")
RATE_CDRS_LITERAL_STATUS_SQL = rated_query(f"SELECT {RATED_OUT}, literal_status AS rating_status FROM rated")

ELIGIBLE_SUBSCRIBERS_SQL = """SELECT customer_id, rate_plan_id FROM subscribers
WHERE status = 'active' AND subscription_type = 'postpaid'"""

REFERENCE_KEY_CHECK_SQL = """
SELECT 'subscriber' AS lookup, customer_id AS key_value, count(*) AS occurrences FROM subscribers
WHERE status = 'active' AND subscription_type = 'postpaid' AND customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_code, count(*) FROM product_catalog WHERE product_code IS NOT NULL
GROUP BY product_code HAVING count(*) > 1
UNION ALL
SELECT 'tariff', rate_plan_id || '|' || product_code, count(*) FROM rate_plans
WHERE rate_plan_id IS NOT NULL AND product_code IS NOT NULL
GROUP BY rate_plan_id, product_code HAVING count(*) > 1"""

RESOLVE_CUSTOMER_SQL = """SELECT record_ID, record_type,
  CASE WHEN record_type = 'voice' THEN caller_id WHEN record_type = 'sms' THEN sender_id ELSE user_id END
    AS customer_id
FROM cleaned_cdrs"""

CUSTOMER_MEAN_VOLUME_SQL = """SELECT user_id AS customer_id,
  CAST(sum(TRY_CAST(data_volume_mb AS DECIMAL(38,2))) AS DOUBLE) / count(TRY_CAST(data_volume_mb AS DECIMAL(38,2))) AS user_mean_mb
FROM cleaned_cdrs WHERE record_type = 'data' GROUP BY user_id"""

JOIN_SUBSCRIBERS_SQL = rated_query("SELECT record_ID, customer_id, record_type, product_code, rate_plan_id FROM rated")
JOIN_CATALOG_SQL = rated_query("SELECT record_ID, customer_id, product_code, rate_plan_id, rate_type, unit FROM rated")
JOIN_TARIFFS_SQL = rated_query(
    """SELECT record_ID, customer_id, product_code, rate_plan_id, rate_type, unit_price, free_units,
  tier_threshold, tier_price FROM rated"""
)
IMPUTE_VOLUME_SQL = rated_query(
    """SELECT record_ID, customer_id, data_volume_mb, user_mean_mb, imputed_mb,
  CASE WHEN stored_status = 'needs_review' THEN 'imputed' ELSE stored_status END AS rating_status
FROM rated WHERE record_type = 'data'"""
)
BILLABLE_UNITS_SQL = rated_query("SELECT record_ID, record_type, billable_units FROM rated")
PRICE_FLAT_SQL = rated_query(
    """SELECT record_ID, product_code, billable_units, free_units, unit_price, cost
FROM rated WHERE rate_type = 'flat'"""
)
PRICE_TIERED_SQL = rated_query(
    """SELECT record_ID, product_code, billable_units, free_units, tier_threshold, cost
FROM rated WHERE rate_type = 'tiered'"""
)
RATING_STATUS_SQL = rated_query("SELECT record_ID, cost, stored_status, final_status AS rating_status FROM rated")
IMPUTATION_AUDIT_SQL = rated_query(
    """SELECT record_ID, customer_id, user_mean_mb, imputed_mb,
  CASE WHEN user_mean_mb IS NOT NULL THEN 'customer_mean' ELSE 'zero' END AS source
FROM rated WHERE record_type = 'data' AND data_volume_mb IS NULL"""
)
