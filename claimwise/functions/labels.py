"""Canonical labels for free-typed categorical fields.

Extract values come in any case and with stray spaces. A value maps to its
canonical label when, trimmed and lower-cased, it equals one of the labels;
otherwise it is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claim statuses, policy types and customer regions as the project spells them.
STATUSES = ("Pending", "Approved", "Rejected")
POLICY_TYPES = ("Life", "Auto", "Health")
REGIONS = ("East", "South", "West", "North")
# Accepted spellings of gender, lower case, and the label each maps to.
GENDER_SPELLINGS = {"male": "Male", "m": "Male", "female": "Female", "f": "Female"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _canonical(value: Column | str, spellings: dict[str, str]) -> Column:
    folded = F.lower(F.trim(_col(value)))
    out = None
    for spelling, label in spellings.items():
        cond = folded == F.lit(spelling)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def canonical_status(value: Column | str) -> Column:
    return _canonical(value, {s.lower(): s for s in STATUSES})


def canonical_policy_type(value: Column | str) -> Column:
    return _canonical(value, {s.lower(): s for s in POLICY_TYPES})


def canonical_region(value: Column | str) -> Column:
    return _canonical(value, {s.lower(): s for s in REGIONS})


def canonical_gender(value: Column | str) -> Column:
    return _canonical(value, GENDER_SPELLINGS)


def normalized_key(value: Column | str) -> Column:
    """Id folded for a forgiving match: spaces trimmed, lower case."""
    return F.lower(F.trim(_col(value)))
