"""Alerts while usage streams in: customers whose charges of a month pass a limit."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cdrflow.operators import rating as OR
from cdrflow.operators.mediation import clean_records
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources.messages import decode_messages
from cdrflow.streaming.start import append_to, start

# A sum counts as over the limit when it exceeds it by more than rounding can explain.
TOLERANCE = 0.00001
# Messages come in the order of the bus, give or take this much.
DISORDER = "1 day"
# A month's charges are remembered for this long after its end; usage that arrives later raises no alert.
REMEMBERED_DAYS = 366
ALERT = "month date, customer_id string, msg_offset long, charges double"


def _needed(limit: float):
    """Keep of each customer and month only the records that can be the first to pass the limit, or lead up to it.

    Once the charges of some of the records have passed the limit, a later one
    can't be the first.  So a busy customer sends few records to the task that
    keeps its sum.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("msg_offset")
            before = batch.groupby(["month", "customer_id"]).cost.cumsum() - batch.cost
            yield batch[(before <= limit + TOLERANCE) | (batch.cost.min() < 0)]

    return run


def _forget_after(month: date) -> int:
    """When a month's sum is dropped, in milliseconds."""
    after = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
    return int(after.timestamp() + REMEMBERED_DAYS * 86400) * 1000


def _first_over(limit: float):
    """Carry the sum of a customer's month and report the message that takes it over the limit."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        spent, alerted = state.get if state.exists else (0.0, False)
        rows = pd.concat(batches).sort_values("msg_offset")
        if not alerted:
            totals = spent + rows.cost.cumsum()
            over = rows.assign(charges=totals)[totals > limit + TOLERANCE].head(1)
            spent, alerted = float(totals.iloc[-1]), len(over) > 0
            if alerted:
                yield over.assign(month=key[0], customer_id=key[1])[["month", "customer_id", "msg_offset", "charges"]]
        state.update((spent, alerted))
        state.setTimeoutTimestamp(_forget_after(key[0]))

    return run


def spend_alerts(
    messages: DataFrame, lookups: OR.Lookups, limit: float, as_of: date | str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One row for each customer and month, as soon as the month's charges pass ``limit``.

    Messages are mediated and priced as they come; ``lookups`` hold the lines,
    tariffs and mean volumes (see ``rating.prepare_lookups``).  ``msg_offset`` is
    the message that takes the sum over the limit and ``charges`` the sum then.
    """
    cleaned = clean_records(
        decode_messages(messages, keep=("msg_offset", "broker_ts")), as_of, rules, passthrough=("msg_offset", "broker_ts")
    )
    priced = OR.price_records(OR.resolve_customer(cleaned), lookups)
    month = F.trunc(F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())), "month")
    charged = priced.select(month.alias("month"), "customer_id", "msg_offset", "broker_ts", "cost").where(
        (F.col("cost") != 0) & (F.datediff("broker_ts", F.add_months("month", 1)) < REMEMBERED_DAYS)
    )
    needed = charged.mapInPandas(_needed(limit), charged.schema).withWatermark("broker_ts", DISORDER)
    return needed.groupBy("month", "customer_id").applyInPandasWithState(
        _first_over(limit), ALERT, "spent double, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_spend_alerts(
    messages: DataFrame,
    lookups: OR.Lookups,
    path: str,
    checkpoint_path: str,
    limit: float,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    processing_time: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every alert to a Parquet folder once, also when the stream is restarted on its checkpoint."""
    alerts = spend_alerts(messages, lookups, limit, as_of, rules)
    return start(append_to(alerts, path), checkpoint_path, processing_time, available_now)
