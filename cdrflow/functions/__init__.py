"""Column builders shared by the operators."""

from cdrflow.functions.aggregates import exact_mean, exact_sum
from cdrflow.functions.numbers import is_valid_number, number_pattern, plan_prefix
from cdrflow.functions.pricing import cost, final_status, flat_cost, literal_status, tier_band, tiered_cost
from cdrflow.functions.text import map_values, normalize_technology, region_key

__all__ = [
    "cost",
    "exact_mean",
    "exact_sum",
    "final_status",
    "flat_cost",
    "is_valid_number",
    "literal_status",
    "map_values",
    "normalize_technology",
    "number_pattern",
    "plan_prefix",
    "region_key",
    "tier_band",
    "tiered_cost",
]
