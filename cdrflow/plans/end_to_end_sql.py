"""Expected-result SQL (DuckDB dialect) of the end-to-end job.

The tables are visible as views under their own names.
"""

from __future__ import annotations

from cdrflow.plans.mediation_sql import CLEANED_CTES
from cdrflow.plans.rating_sql import RATED_BODY, RATED_OUT

# History plus newly mediated messages, rated as one store.
MEDIATE_AND_RATE_SQL = (
    "WITH "
    + CLEANED_CTES
    + """,
store AS (
  SELECT * EXCLUDE (msg_offset) REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM cleaned
  UNION ALL BY NAME SELECT * FROM cleaned_cdrs
),"""
    + RATED_BODY
    + f"\nSELECT {RATED_OUT}, final_status AS rating_status FROM rated"
)
