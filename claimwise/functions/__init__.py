"""Column expressions shared by every job: date parsing, age, duration, labels."""

from claimwise.functions.dates import (
    AS_OF,
    age_in_years,
    duration_months,
    parse_date_text,
    utc_date,
)
from claimwise.functions.labels import (
    canonical_gender,
    canonical_policy_type,
    canonical_region,
    canonical_status,
    normalized_key,
)

__all__ = [
    "AS_OF",
    "age_in_years",
    "duration_months",
    "parse_date_text",
    "utc_date",
    "canonical_gender",
    "canonical_policy_type",
    "canonical_region",
    "canonical_status",
    "normalized_key",
]
