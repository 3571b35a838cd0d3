"""Accessory compatibility rules: JSON text to typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RULE_MAP = T.MapType(T.StringType(), T.StringType())

# The four rule keys, matched case-sensitively.
RULE_KEYS = ("type", "form_factor", "connector", "min_tier")


def parse_rule(text: Column) -> Column:
    """The rule as a struct; ``has_rule`` is false for NULL, empty, malformed or non-object text.

    Spark's JSON reader accepts single-quoted keys and strings by default and yields
    NULL for anything that is not an object, so a map parse decides ``has_rule``.
    """
    m = F.from_json(text, _RULE_MAP)
    return F.struct(
        m.isNotNull().alias("has_rule"),
        m.getItem("type").alias("rule_type"),
        m.getItem("form_factor").alias("form_factor"),
        m.getItem("connector").alias("connector"),
        m.getItem("min_tier").try_cast("double").alias("min_tier"),
    )


def rule_to_json(rule_type: Column, form_factor: Column, connector: Column, min_tier: Column) -> Column:
    """Typed rule fields back to JSON text, leaving absent keys out."""
    return F.to_json(F.struct(
        rule_type.alias("type"), form_factor.alias("form_factor"),
        connector.alias("connector"), min_tier.alias("min_tier")))


def form_factor_rule_text(form_factor: Column) -> Column:
    """The rule text of a form-factor rule, written as '{"form_factor": "<value>"}'."""
    quoted = F.regexp_replace(F.to_json(F.array(form_factor)), r"^\[|\]$", "")
    return F.format_string('{"form_factor": %s}', quoted)
