"""The current zone: the latest version of every claim, policy and customer,
with dates parsed and labels made canonical.

Analytics read current rows only. Each table is reduced with one partially
aggregated shuffle on its own id (see ``operators.versions``); parsing and
label folding are projections fused into the same code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import parse_date_text
from claimwise.functions.labels import (
    canonical_gender,
    canonical_policy_type,
    canonical_region,
    canonical_status,
)
from claimwise.operators.versions import current_claims, current_customers, current_policies
from claimwise.sources.tables import RawZone, stored_copy


def shape_claims(claims: DataFrame) -> DataFrame:
    """Claims with ``claim_day`` (parsed date) and canonical ``status_value``."""
    return claims.withColumn("claim_day", parse_date_text("claim_date")).withColumn(
        "status_value", canonical_status("status")
    )


def shape_policies(policies: DataFrame) -> DataFrame:
    """Policies with ``start_day``, ``end_day`` and canonical ``type_value``."""
    return (
        policies.withColumn("start_day", parse_date_text("start_date"))
        .withColumn("end_day", parse_date_text("end_date"))
        .withColumn("type_value", canonical_policy_type("policy_type"))
    )


def shape_customers(customers: DataFrame) -> DataFrame:
    """Customers with ``dob_day`` and canonical ``region_value`` and ``gender_value``."""
    return (
        customers.withColumn("dob_day", parse_date_text("dob"))
        .withColumn("region_value", canonical_region("region"))
        .withColumn("gender_value", canonical_gender("gender"))
    )


@dataclass(frozen=True)
class CurrentZone:
    claims: DataFrame
    policies: DataFrame
    customers: DataFrame

    @classmethod
    def from_raw(cls, raw: RawZone) -> CurrentZone:
        return cls(
            claims=shape_claims(current_claims(raw.claims)),
            policies=shape_policies(current_policies(raw.policies)),
            customers=shape_customers(current_customers(raw.customers)),
        )

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> CurrentZone:
        return cls.from_raw(RawZone(spark, root))

    def for_claim_joins(self) -> CurrentZone:
        """The same zone with policies and customers stored once in the shared folder.

        Adaptive execution splits a hot policy in a join only if both sides come
        straight from a shuffle, which the window that picks latest versions prevents.
        """
        return CurrentZone(self.claims, stored_copy(self.policies, "policies"), stored_copy(self.customers, "customers"))


def claims_per_policy(claims: DataFrame, *extra_keys: str, **aggs) -> DataFrame:
    """Aggregate claims per policy (and optional extra keys) before any join.

    A policy may hold a large share of all claims; aggregating first turns it
    into a single row (the partial aggregate runs before the shuffle), so the
    join that follows sees one row per policy instead of a hot key.
    """
    base = {
        "claim_count": F.count(F.lit(1)),
        "amount_sum": F.sum("claim_amount"),
    }
    base.update(aggs)
    return claims.filter(F.col("policy_id").isNotNull()).groupBy("policy_id", *extra_keys).agg(
        *[expr.alias(name) for name, expr in base.items()]
    )
