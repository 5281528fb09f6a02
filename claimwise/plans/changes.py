"""Keeping the published wide claims table up to date from changes, with a log of them.

``DetailsStore`` holds the current claims, policies and customers and the wide
table that joins them, one row per current claim with a current policy and holder.
A batch of new record versions is applied in proportion to what it reaches:

1. the claims that it can change are its own, those on its policies, and those on
   the policies of its customers;
2. only these claims are joined anew, from the tables as they are after the batch;
3. their wide rows are compared with the published ones, and those that differ
   are logged and replaced.

The four tables and the log switch to their new state in one step
(``sources.store``). So readers never see a half-applied batch, and a batch that
was stopped is applied by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.versions import VERSION_COLUMN
from claimwise.plans.processed import CLAIM_JOIN_COLUMNS, CUSTOMER_JOIN_COLUMNS, POLICY_JOIN_COLUMNS, wide_table
from claimwise.schemas import WIDE_COLUMNS
from claimwise.sources.store import Store
from claimwise.sources.tables import stored_copy

KEYS = {"claims": "claim_id", "policies": "policy_id", "customers": "customer_id"}
# What the wide table is made from; age and duration are derived.
USED = {"claims": CLAIM_JOIN_COLUMNS, "policies": POLICY_JOIN_COLUMNS, "customers": CUSTOMER_JOIN_COLUMNS}
DERIVED = ("age", "duration_months")
WIDE, LOG = "claims_with_details", "changes"


def _used(claims: DataFrame, policies: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The given record versions, each with the columns that the wide table needs."""
    given = {"claims": claims, "policies": policies, "customers": customers}
    return {name: df.select(*(c for c in USED[name] if c not in DERIVED), VERSION_COLUMN) for name, df in given.items()}


class DetailsStore:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.date):
        self.store = Store(spark, root)
        self.as_of = as_of

    def publish(self, claims: DataFrame, policies: DataFrame, customers: DataFrame) -> None:
        """Build all tables from every record version there is so far."""
        given = _used(claims, policies, customers)
        tables = {name: self.store.write(df, KEYS[name], latest=True) for name, df in given.items()}
        current = [self.store.frame(tables[name]) for name in KEYS]
        wide = wide_table(*current, self.as_of)  # a row per claim at most
        self.store.commit(tables | {WIDE: self.store.write(wide, "claim_id", tables["claims"].buckets)})

    def details(self) -> DataFrame:
        return self.store.read(WIDE).select(*WIDE_COLUMNS)

    def apply(self, claims: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
        """Apply new record versions and return ``(claim_id, change)`` of the claims whose wide row changed."""
        old = self.store.tables()
        new = {name: self.store.merge(old[name], df) for name, df in _used(claims, policies, customers).items()}
        current = {name: self.store.frame(table) for name, table in new.items()}

        holders = customers.select("customer_id").distinct()
        reached = current["policies"].join(holders, "customer_id", "left_semi").select("policy_id").union(policies.select("policy_id")).distinct()
        on_policies = current["claims"].join(reached, "policy_id", "left_semi").select("claim_id")
        affected = stored_copy(on_policies.union(claims.select("claim_id")).distinct(), "affected-claims")

        touched = current["claims"].join(affected, "claim_id", "left_semi")
        after = wide_table(touched, current["policies"], current["customers"], self.as_of)
        before = self.store.frame(old[WIDE]).join(affected, "claim_id", "left_semi")
        row = F.struct(*WIDE_COLUMNS)
        both = before.select("claim_id", row.alias("before")).join(after.select("claim_id", row.alias("after")), "claim_id", "full")
        changed = both.filter(~F.col("before").eqNullSafe(F.col("after"))).withColumn(
            "change", F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
        )
        changed = stored_copy(changed.select("claim_id", "change", "after"), "changed-claims")

        ids = changed.select("claim_id")
        renewed = changed.filter("after is not null").select("after.*")
        new[WIDE] = self.store.rewrite(
            old[WIDE], ids, lambda rows: rows.join(ids, "claim_id", "left_anti").select(*rows.columns).unionByName(renewed)
        )
        new[LOG] = self.store.write(changed.select("claim_id", "change"))
        self.store.commit(new)
        return self.store.read(LOG)
