"""Phone number checks against a numbering plan, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdrflow.rules import NUMBERING_PLAN


def number_pattern(plan=NUMBERING_PLAN) -> str:
    """Regular expression matching a whole number of the plan, ASCII digits only.

    The pattern ends with \\z rather than $, so a trailing newline fails.
    """
    alternatives = "|".join(f"{prefix}[0-9]{{{digits}}}" for prefix, digits in plan)
    return f"^(?:{alternatives})\\z"


def is_valid_number(column: str | Column, plan=NUMBERING_PLAN) -> Column:
    """True when the value is a number of the plan; null stays null."""
    c = F.col(column) if isinstance(column, str) else column
    return c.rlike(number_pattern(plan))


def plan_prefix(column: str | Column, plan=NUMBERING_PLAN) -> Column:
    """The plan prefix a number starts with, longest first; null when none."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for prefix, _ in sorted(plan, key=lambda p: -len(p[0])):
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    return expr
