"""Rule tables drawn from the ``code_rule`` source.

Rule data is a fixed set of business settings (a few thousand rows at most,
independent of data volume), so each rule table is made distinct, and the planner broadcasts it by its
measured size to the joins that classify the large activity tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.functions.codes import strip


class Rules:
    """Typed views over ``code_rule``; every code is space-trimmed and distinct."""

    def __init__(self, code_rule: DataFrame):
        self._df = code_rule

    def _set(self, name: str) -> DataFrame:
        return self._df.where(strip("rule_set") == name)

    def contact(self) -> DataFrame:
        """(channel, code, sub_code, label) for phone-channel contact records."""
        return self._set("CONTACT").select(
            strip("channel").alias("channel"), strip("code").alias("code"),
            strip("sub_code").alias("sub_code"), strip("label").alias("label")).distinct()

    def transactions(self) -> DataFrame:
        """(src_sys, code, label) with labels RECURRING_TRANS, NON_RECURRING_TRANS or IGNORED."""
        return self._set("TXN").select(
            strip("src_sys").alias("src_sys"), strip("code").alias("code"),
            strip("label").alias("label")).distinct()

    def tax_forms(self) -> DataFrame:
        """(src_sys, code, label) with labels TAX_FORM_1099 or TAX_FORM_1042S."""
        return self._set("TAX_FORM").select(
            strip("src_sys").alias("src_sys"), strip("code").alias("code"),
            strip("label").alias("label")).distinct()

    def owner_roles(self) -> DataFrame:
        """(role, priority): 1 for the primary owner, 2 for co-owner roles."""
        return self._set("OWNER_ROLE").select(
            strip("code").alias("role"), strip("label").cast("int").alias("priority")).distinct()

    def contact_roles(self) -> DataFrame:
        """(role) roles whose holders' contacts count for an account."""
        return self._set("CONTACT_ROLE").select(strip("code").alias("role")).distinct()

    def states(self) -> DataFrame:
        """(state) valid state codes, case-sensitive."""
        return self._set("STATE").select(strip("code").alias("state")).distinct()
