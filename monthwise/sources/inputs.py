"""Input table schemas and the schema-validating loader used by every job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from monthwise.functions.numbers import finite

# A directory containing `<table>.parquet` for each input, or a mapping of table name to DataFrame.
Source = str | Mapping[str, DataFrame]

SCHEMAS = {
    "member_months": (
        "member_id bigint, period_code string, status_code string, age int, employer_id bigint, wage bigint, "
        "received_at timestamp_ntz"
    ),
    "members": "member_id bigint, sex string, country string",
    "lag_factors": "age_days bigint, factor double",
    "employment": (
        "period_code string, sex string, age_group string, background string, domicile string, "
        "total_employed double, public_employed double"
    ),
    "median_wages": "area_id bigint, observed_at timestamp_ntz, median_wage double",
    "purchasing_trends": "area_id bigint, observed_at timestamp_ntz, trend_value double",
    "feed_files": "file_id bigint, feed string, area_id bigint, fetched_at timestamp_ntz, csv_text string",
    "link_pages": "area_id bigint, url string, html string",
    "workbooks": "url string, file_bytes binary",
    "dataset_catalog": "dataset_id string, dataset_name string, url string",
    "rate_archives": "url string, file_bytes binary",
    "country_names": "country string, local_name string",
}

# Schemas for deletions and updates to previously loaded member data.
CHANGE_SCHEMAS = {
    "record_deletions": "member_id bigint, employer_id bigint, period_code string",
    "register_edits": SCHEMAS["members"],
}

# For each declared type, the types that databases and other writers may use instead. These are cast on load.
_COMPATIBLE_TYPES = {
    IntegerType: (IntegralType, DecimalType),
    LongType: (IntegralType, DecimalType),
    DoubleType: (NumericType,),
    StringType: (IntegralType,),
    TimestampNTZType: (TimestampType, DateType),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def get_declared_schema(table_name: str) -> StructType:
    return StructType.fromDDL((SCHEMAS | CHANGE_SCHEMAS)[table_name])


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def _find_schema_mismatches(
    actual_schema: StructType, declared_schema: StructType
) -> list[str]:
    mismatches = []
    for field in declared_schema:
        if field.name not in actual_schema.names:
            mismatches.append(f"column '{field.name}' is missing")
            continue
        actual_type = actual_schema[field.name].dataType
        expected_type = field.dataType
        if not isinstance(
            actual_type,
            (
                type(expected_type),
                NullType,
                *_COMPATIBLE_TYPES.get(type(expected_type), ()),
            ),
        ):
            mismatches.append(
                f"column '{field.name}' is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    return mismatches


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate, select and cast the table's declared columns, replacing NaN and infinity with null."""
    declared_schema = get_declared_schema(table_name)
    mismatches = _find_schema_mismatches(df.schema, declared_schema)
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    # Even a no-op cast can block predicate pushdown to a database, so only cast columns whose type differs.
    cast_cols = {
        field.name: col(field.name).cast(field.dataType)
        for field in declared_schema
        if field.dataType != df.schema[field.name].dataType
    }
    finite_cols = {
        field.name: finite(col(field.name))
        for field in declared_schema
        if field.dataType == DoubleType()
    }
    return (
        df.selectExpr(*declared_schema.names)
        .withColumns(cast_cols)
        .withColumns(finite_cols)
    )


def load(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Load an input table and conform it to its declared schema."""
    df = (
        source[table_name]
        if isinstance(source, Mapping)
        else spark.read.parquet(table_path(source, table_name))
    )
    return conform_to_schema(df, table_name)


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of a directory's input files without reading their contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(data_dir, table_name) for table_name in SCHEMAS])
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
