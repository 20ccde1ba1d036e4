"""Business rules are parameters: a changed rule set changes the cleaning, nothing else."""

import json
from datetime import datetime

from cdrflow import schemas
from cdrflow.operators import mediation as M
from cdrflow.rules import NUMBERING_PLAN, Rules
from cdrflow.sources.messages import decode_messages


def _messages(spark, payloads):
    rows = [(i, b"k", p.encode(), datetime(2026, 3, 1)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_custom_numbering_plan_and_aliases(spark):
    # made-up voice record to a number of a country the default plan does not know
    payload = json.dumps({
        "record_ID": "r", "record_type": "voice", "timestamp": "2026-03-02T10:00:00", "technology": "LTE-A",
        "caller_id": "212600000001", "callee_id": "905321234567", "duration_sec": 30,
    })
    decoded = decode_messages(_messages(spark, [payload]))
    default = M.clean_records(decoded, "2026-03-01").first()
    assert (default.callee_id, default.product_code, default.technology) == ("inconnu", "VOICE_NAT", "LTE-A")
    custom = Rules(
        numbering_plan=NUMBERING_PLAN + (("90", 10),),
        technology_aliases={"LTE": "4G", "LTE-A": "4G", "NR": "5G", "UMTS": "3G"},
        unknown="unknown",
    )
    row = M.clean_records(decoded, "2026-03-01", custom).first()
    assert (row.callee_id, row.product_code, row.technology, row.cell_id) == ("905321234567", "VOICE_INT", "4G", "unknown")


def test_custom_eligibility(spark):
    from cdrflow.operators.rating import eligible_subscribers

    # made-up subscriber lines
    subs = spark.createDataFrame(
        [
            ("212600000001", "2025-01-01", "postpaid", "active", "R", "Basic"),
            ("212600000002", "2025-01-01", "prepaid", "active", "R", "Basic"),
            ("212600000003", "2025-01-01", "postpaid", "Active", "R", "Basic"),
        ],
        schemas.SUBSCRIBERS,
    )
    default = {r.customer_id for r in eligible_subscribers(subs).collect()}
    prepaid = {r.customer_id for r in eligible_subscribers(subs, Rules(eligible_subscription="prepaid")).collect()}
    assert default == {"212600000001"} and prepaid == {"212600000002"}
