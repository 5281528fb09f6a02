"""DuckDB spellings of the shared expressions, for the reference SQL kept
beside each job. The SQL runs over views named after the raw tables."""

from __future__ import annotations

from claimwise.functions.labels import GENDER_SPELLINGS, POLICY_TYPES, REGIONS, STATUSES

AS_OF_SQL = "DATE '2025-01-01'"


def date_of(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(trim({x}), '%Y-%m-%d') AS DATE) END)"
    )


def _label(x: str, spellings: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in spellings.items())
    return f"(CASE lower(trim({x})) {whens} END)"


def status_of(x: str) -> str:
    return _label(x, {s.lower(): s for s in STATUSES})


def policy_type_of(x: str) -> str:
    return _label(x, {s.lower(): s for s in POLICY_TYPES})


def region_of(x: str) -> str:
    return _label(x, {s.lower(): s for s in REGIONS})


def gender_of(x: str) -> str:
    return _label(x, GENDER_SPELLINGS)


def age_of(dob_date: str, as_of: str = AS_OF_SQL) -> str:
    return f"CAST(trunc(date_diff('day', {dob_date}, {as_of}) / 365.0) AS INT)"


def duration_of(s: str, e: str) -> str:
    return (
        f"CAST(trunc((year({e}) - year({s})) * 12 + month({e}) - month({s}) "
        f"+ CASE WHEN day({e}) = day({s}) OR ({s} = last_day({s}) AND {e} = last_day({e})) "
        f"THEN 0 ELSE (day({e}) - day({s})) / 31.0 END) AS INT)"
    )


def current(table: str, key: str) -> str:
    """Latest row per key (ties broken by the whole row, descending)."""
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY loaded_at DESC) AS _rn FROM {table}) WHERE _rn = 1)"
    )


CURRENT_CLAIMS = current("claim_records", "claim_id")
CURRENT_POLICIES = current("policy_records", "policy_id")
CURRENT_CUSTOMERS = current("customer_records", "customer_id")


CURRENT_CTES = f"""
c AS (SELECT claim_id, policy_id, claim_date, claim_amount, status, description, loaded_at,
             extract_id, {date_of('claim_date')} AS claim_day, {status_of('status')} AS status_value
      FROM {CURRENT_CLAIMS}),
p AS (SELECT policy_id, customer_id, policy_type, start_date, end_date, premium,
             {date_of('start_date')} AS start_day, {date_of('end_date')} AS end_day,
             {policy_type_of('policy_type')} AS type_value
      FROM {CURRENT_POLICIES}),
u AS (SELECT customer_id, name, dob, gender, region, {date_of('dob')} AS dob_day,
             {region_of('region')} AS region_value, {gender_of('gender')} AS gender_value
      FROM {CURRENT_CUSTOMERS})
"""
