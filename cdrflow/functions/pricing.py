"""Pricing formulas and rating status rules, as Column expressions.

All arithmetic is in double and nothing is rounded.  A comparison with null is
false and a null operand gives a null cost, so the when() form is used rather
than greatest()/least(), which would skip nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdrflow import rules as R


def flat_cost(units: Column, free: Column, price: Column) -> Column:
    """0 within the free allowance, else units beyond it times the unit price."""
    return F.when(units <= free, F.lit(0.0)).otherwise((units - free) * price)


def tiered_cost(units: Column, free: Column, price: Column, threshold: Column, tier_price: Column) -> Column:
    """Free allowance, a first band at the unit price up to the threshold, then the tier price.

    The threshold counts from zero, not from the end of the allowance.
    """
    return (
        F.when(units <= free, F.lit(0.0))
        .when(units <= threshold, (units - free) * price)
        .otherwise((threshold - free) * price + (units - threshold) * tier_price)
    )


def cost(
    rate_type: Column,
    units: Column,
    free: Column,
    price: Column,
    threshold: Column,
    tier_price: Column,
) -> Column:
    """Cost by the product's rate type; a type without a pricing rule gives null."""
    return (
        F.when(rate_type == "flat", flat_cost(units, free, price))
        .when(rate_type == "tiered", tiered_cost(units, free, price, threshold, tier_price))
        .otherwise(F.lit(None).cast("double"))
    )


def tier_band(units: Column, free: Column, threshold: Column) -> Column:
    """Which band of a tiered tariff the units reach: allowance, first, upper or unknown."""
    return (
        F.when(units <= free, F.lit("allowance"))
        .when(units <= threshold, F.lit("first"))
        .when(threshold.isNotNull(), F.lit("upper"))
        .otherwise(F.lit("unknown"))
    )


def final_status(cost_col: Column, stored_status: Column) -> Column:
    """unmatched when no price applies, imputed when the record needed review, else rated."""
    return (
        F.when(cost_col.isNull(), F.lit(R.UNMATCHED))
        .when(stored_status == R.NEEDS_REVIEW, F.lit(R.IMPUTED))
        .otherwise(F.lit(R.RATED))
    )


def literal_status(cost_col: Column, stored_volume: Column, stored_duration: Column) -> Column:
    """The original rule: imputed when the stored volume or call duration is null."""
    return (
        F.when(stored_volume.isNull() | stored_duration.isNull(), F.lit(R.IMPUTED))
        .when(cost_col.isNull(), F.lit(R.UNMATCHED))
        .otherwise(F.lit(R.RATED))
    )
