"""Base-model extraction from product names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone brands of the catalogue, as they are spelled in model names.
DEFAULT_BRANDS = ("Aurel", "Veltra", "Quorin", "Sablo", "Tessary", "Ombrix", "Ivenza", "Drovan")

# Variant suffixes, tried in this order (so a 'Pro Max' name yields '... Pro').
VARIANTS = (" Pro", " Plus", " Pro Max", " Mini")


def base_model_pattern(brands=DEFAULT_BRANDS) -> str:
    """Brand, one space, a one- or two-digit generation, then an optional variant."""
    brand_alt = "|".join(re.escape(b) for b in brands)
    variant_alt = "|".join(re.escape(v) for v in VARIANTS)
    return f"(?:{brand_alt}) [0-9]{{1,2}}(?:{variant_alt})?"


def base_model(model_name: Column, brands=DEFAULT_BRANDS) -> Column:
    """Leftmost base-model match in the name, NULL (never '') when there is none."""
    return F.regexp_substr(model_name, F.lit(base_model_pattern(brands)))
