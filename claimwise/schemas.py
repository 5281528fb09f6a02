"""Schemas of the raw extracts and the catalog's declared shapes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def schema_of(columns: str) -> StructType:
    """Build a flat schema from ``"name type, name type"`` text."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


CLAIM_RECORDS = schema_of(
    "claim_id string, policy_id string, claim_date string, claim_amount double, "
    "status string, description string, loaded_at timestamp, extract_id bigint"
)
POLICY_RECORDS = schema_of(
    "policy_id string, customer_id string, policy_type string, start_date string, "
    "end_date string, premium double, loaded_at timestamp, extract_id bigint"
)
CUSTOMER_RECORDS = schema_of(
    "customer_id string, name string, dob string, gender string, region string, "
    "loaded_at timestamp, extract_id bigint"
)
EXTRACT_FILES = schema_of(
    "extract_id bigint, entity string, file_name string, landed_at timestamp, "
    "source_system string"
)

RAW_SCHEMAS = {
    "claim_records": CLAIM_RECORDS,
    "policy_records": POLICY_RECORDS,
    "customer_records": CUSTOMER_RECORDS,
    "extract_files": EXTRACT_FILES,
}

# Extract entity name -> raw table it feeds.
ENTITY_TABLES = {
    "claims": "claim_records",
    "policies": "policy_records",
    "customers": "customer_records",
}

# Column order of the wide claims table.
WIDE_COLUMNS = (
    "customer_id", "policy_id", "claim_id", "claim_date", "claim_amount", "status",
    "policy_type", "start_date", "end_date", "premium", "duration_months",
    "name", "dob", "gender", "region", "age",
)

# Shapes the catalog declares for the processed tables. Names are snake case;
# first_name, last_name and customer_id on claim_data are declared but never
# stored, so conforming fills them with NULL.
DECLARED = {
    "claim_data": "claim_id string, policy_id string, customer_id string, "
    "claim_amount double, claim_date string",
    "customer_data": "customer_id string, first_name string, last_name string, "
    "dob string, age int",
    "policies_data": "policy_id string, customer_id string, start_date string, "
    "end_date string, duration_months int",
    "claims_with_details": "claim_id string, policy_id string, customer_id string, "
    "claim_amount double, claim_date string, first_name string, last_name string, "
    "dob string, age int, start_date string, end_date string, duration_months int",
}
