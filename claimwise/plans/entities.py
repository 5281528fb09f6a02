"""Entity resolution over ids: customers registered more than once, and
chains of policy renewals.

Both build an edge list without pairing all members of a group: members of a
matching group are linked to the group's smallest id (a star), and renewal
links come from ordered scans over each holder's policy ends and starts. The groups are
then the connected components of the edges (``operators.components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.operators.components import connected_components
from claimwise.operators.ordered import next_in_group, running_max
from claimwise.operators.versions import VERSION_COLUMN, current_policies
from claimwise.plans.current import CurrentZone
from claimwise.session import run_folder, shared_root
from claimwise.sources.store import Store
from claimwise.sources.tables import RawZone, stored_copy

RENEWAL_WINDOW_DAYS = 31


def _star(members: DataFrame, group_cols: list[str], id_col: str) -> DataFrame:
    """Edges from every member of a group to the group's smallest id."""
    hubs = members.groupBy(*group_cols).agg(F.min(id_col).alias("dst"))
    return members.join(hubs, group_cols).select(F.col(id_col).alias("src"), "dst").filter(
        F.col("src") != F.col("dst")
    )


def folded_name(name: str) -> F.Column:
    """Name compared loosely: trimmed, inner runs of white space collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(F.col(name)), r"\s+", " "))


def people(cz: CurrentZone, policy_rows: DataFrame) -> DataFrame:
    """``(id, component)``: every current customer id with the smallest id of the same person."""
    nodes = cz.customers.select(F.col("customer_id").alias("id"))
    named = cz.customers.filter(F.col("name").isNotNull() & F.col("dob_day").isNotNull()).select(
        "customer_id", folded_name("name").alias("folded"), "dob_day"
    )
    same_person = _star(named, ["folded", "dob_day"], "customer_id")
    holders = (
        policy_rows.select("policy_id", "customer_id")
        .filter(F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull())
        .join(nodes.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi")
        .distinct()
    )
    same_policy = _star(holders, ["policy_id"], "customer_id")
    return connected_components(same_person.unionByName(same_policy), nodes)


def duplicate_customer_clusters(cz: CurrentZone, policy_rows: DataFrame) -> DataFrame:
    comps = people(cz, policy_rows)
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sized, "component").filter(F.col("cluster_size") >= 2).select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def duplicate_customer_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return duplicate_customer_clusters(CurrentZone.from_raw(raw), raw.policies)


def merged_customers(cz: CurrentZone, ids: DataFrame) -> DataFrame:
    """One record per person: ``(customer_id, merged_ids, name, dob, gender, region, policies)``.

    ``ids`` is the result of ``people``. The smallest id survives. Details come
    whole from the person's latest record, so they always belong together.
    Policies are counted per holder before they meet the ids, so a holder of very
    many is one row by then.
    """
    held = cz.policies.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("held"))
    details = ["name", "dob", "gender", "region"]
    records = (
        cz.customers.select("customer_id", VERSION_COLUMN, *details)
        .join(ids.withColumnRenamed("id", "customer_id"), "customer_id")
        .join(held, "customer_id", "left")
    )
    by_person = Window.partitionBy("component").orderBy(F.desc(VERSION_COLUMN), "customer_id")
    latest = records.withColumn("nth", F.row_number().over(by_person)).filter("nth = 1").select("component", *details)
    totals = records.groupBy("component").agg(
        F.sort_array(F.collect_list("customer_id")).alias("merged_ids"), F.coalesce(F.sum("held"), F.lit(0)).alias("policies")
    )
    return totals.join(latest, "component").select(F.col("component").alias("customer_id"), "merged_ids", *details, "policies")


def policies_of_survivors(policies: DataFrame, ids: DataFrame) -> DataFrame:
    """``policies`` with each holder replaced by the person's surviving id; unknown and missing holders stay as given.

    Only ids that change are looked up, so a hot holder is joined only if it was merged.
    """
    moved = ids.filter("id <> component").select(F.col("id").alias("customer_id"), "component")
    survivor = F.coalesce("component", "customer_id").alias("customer_id")
    return policies.join(moved, "customer_id", "left").select(*[survivor if c == "customer_id" else c for c in policies.columns])


def merge_duplicate_customers(spark: SparkSession, raw: RawZone, root: str) -> Store:
    """Write ``customers`` (one record per person) and ``policies`` (moved to the survivors) as one version of a store."""
    cz = CurrentZone.from_raw(raw)
    ids = stored_copy(people(cz, raw.policies), "people")
    store = Store(spark, root)
    store.publish({"customers": merged_customers(cz, ids), "policies": policies_of_survivors(current_policies(raw.policies), ids)})
    return store


def merge_duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_customers(spark, RawZone(spark, root), run_folder(spark, "merged-customers")).read("customers")


def renewal_links(policies: DataFrame) -> DataFrame:
    """Edges that connect exactly the renewal chains, without pairing a group.

    A links to B when B starts 0 to 31 days after A ends (same holder and
    type). The policies B links to form a run of consecutive policies in end
    order, so for connectivity it is enough to link B to the last of them
    (the latest end on or before B's start) and to link each pair of
    consecutive ends that some start falls within 31 days of both. Both
    kinds of edge come from ordered scans per (holder, type), so even a
    holder with a huge number of policies yields at most two edges per
    policy and never a pair per combination.
    """
    groups = ["customer_id", "type_value"]
    ends = policies.select(
        *groups, F.unix_date("end_day").alias("d"), F.lit(0).alias("kind"), "policy_id"
    )
    starts = policies.select(
        *groups, F.unix_date("start_day").alias("d"), F.lit(1).alias("kind"), "policy_id"
    )
    events = ends.unionByName(starts)
    # Ends sort before starts on the same day, so a start sees ends of its own day.
    latest_end = running_max(
        events.withColumn("end_key", F.when(F.col("kind") == 0, F.struct("d", "policy_id"))),
        groups, ["d", "kind", "policy_id"], "end_key", "last_end",
    )
    to_latest_end = latest_end.filter(
        (F.col("kind") == 1)
        & F.col("last_end").isNotNull()
        & (F.col("d") - F.col("last_end.d") <= RENEWAL_WINDOW_DAYS)
    ).select(F.col("policy_id").alias("src"), F.col("last_end.policy_id").alias("dst"))
    # Earliest start on or after each end: a running max of the negated start
    # day, scanning the events from the latest backwards.
    backwards = events.select(
        *groups, "policy_id", "kind", "d",
        (-F.col("d")).alias("neg_d"), (-F.col("kind")).alias("neg_kind"),
        F.when(F.col("kind") == 1, -F.col("d")).alias("neg_start"),
    )
    next_start = (
        running_max(backwards, groups, ["neg_d", "neg_kind", "policy_id"], "neg_start", "later")
        .filter(F.col("kind") == 0)
        .select(F.col("policy_id").alias("next_policy_id"), (-F.col("later")).alias("first_start"))
    )
    consecutive = next_in_group(
        ends.select(*groups, "policy_id", "d"), groups, ["d", "policy_id"], ["policy_id"]
    ).filter(F.col("next_policy_id").isNotNull())
    chained = consecutive.join(next_start, "next_policy_id").filter(
        F.col("first_start") <= F.col("d") + RENEWAL_WINDOW_DAYS
    ).select(F.col("policy_id").alias("src"), F.col("next_policy_id").alias("dst"))
    return to_latest_end.unionByName(chained)


def renewal_chains(cz: CurrentZone) -> DataFrame:
    eligible = cz.policies.filter(
        F.col("customer_id").isNotNull() & F.col("type_value").isNotNull()
        & F.col("start_day").isNotNull() & F.col("end_day").isNotNull()
    ).select("policy_id", "customer_id", "type_value", "start_day", "end_day")
    # Three ordered scans and the node list read these policies; materialize
    # the narrow current set once in the checkpoint folder instead of
    # recomputing the latest versions for each.
    shared_root(eligible.sparkSession)
    eligible = eligible.checkpoint(eager=True)
    comps = connected_components(renewal_links(eligible), eligible.select(F.col("policy_id").alias("id")))
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("chain_length"))
    return comps.join(sized, "component").select(
        F.col("id").alias("policy_id"), F.col("component").alias("chain_id"), "chain_length"
    )


def renewal_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return renewal_chains(CurrentZone.read(spark, root))


RENEWAL_CHAINS_SQL = """
WITH RECURSIVE
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn
                                  FROM policy_records) WHERE rn = 1),
v AS (SELECT policy_id, customer_id,
             CASE lower(trim(policy_type)) WHEN 'life' THEN 'Life' WHEN 'auto' THEN 'Auto' WHEN 'health' THEN 'Health' END AS t,
             CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS s,
             CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END AS e
      FROM c),
w AS (SELECT * FROM v WHERE customer_id IS NOT NULL AND t IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL),
g AS (SELECT a.policy_id AS x, b.policy_id AS y FROM w a JOIN w b ON a.customer_id = b.customer_id AND a.t = b.t
        AND date_diff('day', a.e, b.s) BETWEEN 0 AND 31
      UNION SELECT b.policy_id, a.policy_id FROM w a JOIN w b ON a.customer_id = b.customer_id AND a.t = b.t
        AND date_diff('day', a.e, b.s) BETWEEN 0 AND 31
      UNION SELECT policy_id, policy_id FROM w),
r(x, y) AS (SELECT x, y FROM g UNION SELECT r.x, g.y FROM r JOIN g ON r.y = g.x)
SELECT x AS policy_id, min(y) AS chain_id, count(*) AS chain_length FROM r GROUP BY x
"""

_PEOPLE_CTES = """
WITH RECURSIVE
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) AS rn
                                  FROM customer_records) WHERE rn = 1),
people AS (SELECT customer_id, lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS f,
                  CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(trim(dob), '%Y-%m-%d') AS DATE) END AS d
           FROM c WHERE name IS NOT NULL),
h AS (SELECT DISTINCT policy_id, customer_id FROM policy_records
      WHERE policy_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM c)),
g AS (SELECT a.customer_id AS x, b.customer_id AS y FROM people a JOIN people b ON a.f = b.f AND a.d = b.d
      UNION SELECT a.customer_id, b.customer_id FROM h a JOIN h b ON a.policy_id = b.policy_id
      UNION SELECT customer_id, customer_id FROM c),
r(x, y) AS (SELECT x, y FROM g UNION SELECT r.x, g.y FROM r JOIN g ON r.y = g.x)
"""

DUPLICATE_CUSTOMER_CLUSTERS_SQL = _PEOPLE_CTES + """
SELECT x AS customer_id, min(y) AS cluster_id, count(*) AS cluster_size FROM r GROUP BY x HAVING count(*) >= 2
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = _PEOPLE_CTES + """
, person AS (SELECT x AS id, min(y) AS survivor FROM r GROUP BY x),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policy_records) WHERE rn = 1)
SELECT survivor AS customer_id, list(id ORDER BY id) AS merged_ids,
       arg_max(struct_pack(v := name), (loaded_at, -nth)).v AS name, arg_max(struct_pack(v := dob), (loaded_at, -nth)).v AS dob,
       arg_max(struct_pack(v := gender), (loaded_at, -nth)).v AS gender, arg_max(struct_pack(v := region), (loaded_at, -nth)).v AS region,
       CAST(sum((SELECT count(*) FROM p WHERE p.customer_id = id)) AS BIGINT) AS policies
FROM (SELECT *, row_number() OVER (PARTITION BY survivor ORDER BY id) AS nth FROM person JOIN c ON c.customer_id = person.id)
GROUP BY survivor
"""
