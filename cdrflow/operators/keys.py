"""Lookup key validation before rating.

A repeated key in a lookup table would bill a record twice, so rating checks
the eligible subscribers, the catalog and the tariffs first and stops with
the offending key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A lookup table holds a key more than once."""


def _repeats(df: DataFrame, lookup: str, *key: str) -> DataFrame:
    """Repeated keys, compared column by column and named by their parts joined with a bar."""
    return (
        df.select(*key)
        .dropna()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(lookup).alias("lookup"), F.concat_ws("|", *key).alias("key_value"), "occurrences")
    )


def reference_key_check(eligible: DataFrame, catalog: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Every key repeated among eligible subscribers, catalog products or tariff pairs.

    Columns: lookup ('subscriber', 'product', 'tariff'), key_value, occurrences.
    Null keys are ignored; a tariff pair with a null part is ignored too.
    """
    return repeated_subscribers(eligible).unionByName(repeated_lookup_keys(catalog, tariffs))


def repeated_subscribers(eligible: DataFrame) -> DataFrame:
    """Customer numbers with more than one eligible line."""
    return _repeats(eligible, "subscriber", "customer_id")


def repeated_products(catalog: DataFrame) -> DataFrame:
    """Repeated keys of the product catalog."""
    return _repeats(catalog, "product", "product_code")


def repeated_lookup_keys(catalog: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Repeated keys of the product catalog and the tariffs only."""
    return repeated_products(catalog).unionByName(
        _repeats(tariffs, "tariff", "rate_plan_id", "product_code")
    )


def raise_on_repeats(found) -> None:
    """Raise DuplicateKeyError naming the (lookup, key, rows) triples given, if any."""
    found = list(found)
    if found:
        listed = ", ".join(f"{lookup} {key!r} ({n} rows)" for lookup, key, n in found)
        raise DuplicateKeyError(f"repeated lookup keys, rating stopped: {listed}")


def require_unique_keys(eligible: DataFrame, catalog: DataFrame, tariffs: DataFrame) -> None:
    """Raise DuplicateKeyError if any lookup key repeats, before a job writes anything."""
    raise_on_repeats(map(tuple, reference_key_check(eligible, catalog, tariffs).limit(5).collect()))
