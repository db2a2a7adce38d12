"""Readers for the clinic export, its revision feed and the workbook uploads.

Every reader declares its schema (all fields nullable) instead of inferring
it, so a malformed file cannot change column types and Spark can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The thirteen columns of one treatment sheet row, in sheet order.
SHEET_FIELDS = [
    T.StructField("patient_id", T.LongType(), True),
    T.StructField("age", T.LongType(), True),
    T.StructField("sex", T.StringType(), True),
    T.StructField("blood_type", T.StringType(), True),
    T.StructField("nationality", T.StringType(), True),
    T.StructField("chronic_conditions", T.StringType(), True),
    T.StructField("department", T.StringType(), True),
    T.StructField("allergies", T.StringType(), True),
    T.StructField("diagnoses", T.StringType(), True),
    T.StructField("treatment", T.StringType(), True),
    T.StructField("treatment_duration", T.StringType(), True),
    T.StructField("body_sites", T.StringType(), True),
    T.StructField("session_duration", T.StringType(), True),
]
SHEET_COLUMNS = [f.name for f in SHEET_FIELDS]
TEXT_COLUMNS = [f.name for f in SHEET_FIELDS if isinstance(f.dataType, T.StringType)]

RECORD_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), True)]
    + SHEET_FIELDS
    + [
        T.StructField("entered_at", T.TimestampType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
    ]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType(), True),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("revised_at", T.TimestampType(), True),
        T.StructField("change_type", T.StringType(), True),
    ]
    + SHEET_FIELDS
)

DISCHARGE_SCHEMA = T.StructType(
    [
        T.StructField("discharge_id", T.LongType(), True),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("filed_at", T.TimestampType(), True),
        T.StructField("sessions_attended", T.LongType(), True),
        T.StructField("outcome", T.StringType(), True),
    ]
)

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType(), True),
        T.StructField("clinic_code", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("uploaded_at", T.TimestampType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str, added_columns: bool = False) -> DataFrame:
    """Exported treatment sheet rows; with ``added_columns`` also what the files hold beyond the declared schema."""
    schema = RECORD_SCHEMA
    if added_columns:
        found = spark.read.parquet(path).schema
        schema = T.StructType([*schema, *(f for f in found if f.name not in schema.fieldNames())])
    return spark.read.schema(schema).parquet(path)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Change feed of corrections to the exported rows."""
    return spark.read.schema(REVISION_SCHEMA).parquet(path)


def read_discharges(spark: SparkSession, path: str) -> DataFrame:
    """Discharge forms, each filed on one exported row."""
    return spark.read.schema(DISCHARGE_SCHEMA).parquet(path)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded clinic workbook files, one row per upload."""
    return spark.read.schema(WORKBOOK_SCHEMA).parquet(path)
