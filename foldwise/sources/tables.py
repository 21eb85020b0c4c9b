"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from foldwise.sources import files
from foldwise.sources.store import Store

ID = LongType()
INT = IntegerType()
TEXT = StringType()
NUMBER = DoubleType()
UTC_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_WAGE_FIELDS = dict(
    area_id=ID,
    year=INT,
    age=INT,
    education=TEXT,
    jobclass=TEXT,
    job_title=TEXT,
    wage=NUMBER,
)
_DELIVERIES_SCHEMA = _build_schema(
    file_id=ID, file_name=TEXT, delivered_at=UTC_TIME, content=BinaryType()
)

SCHEMAS = {
    "wellbeing": _build_schema(
        area_id=ID,
        area_name=TEXT,
        country=TEXT,
        iso3=TEXT,
        continent=INT,
        happiness=NUMBER,
        stderr=NUMBER,
        logpercapgdp=NUMBER,
        socialsupport=NUMBER,
        healthylifeexpectancy=NUMBER,
        freedom=NUMBER,
        generosity=NUMBER,
        perceptionsofcorruption=NUMBER,
    ),
    "governance": _build_schema(
        area_id=ID,
        province_id=ID,
        country=TEXT,
        regime=TEXT,
        demindx22=NUMBER,
        stability=NUMBER,
        goveff=NUMBER,
        ruleoflaw=NUMBER,
        gdppercap=NUMBER,
        pop21=NUMBER,
        literacy=NUMBER,
        hdi21=NUMBER,
        gdpgrowth=NUMBER,
        gini=NUMBER,
        efidx=NUMBER,
    ),
    "wages": _build_schema(record_id=ID, **_WAGE_FIELDS),
    "wage_feed": _build_schema(
        message_id=ID,
        record_id=ID,
        sent_at=UTC_TIME,
        received_at=UTC_TIME,
        **_WAGE_FIELDS,
    ),
    "wellbeing_files": _DELIVERIES_SCHEMA,
    "governance_files": _DELIVERIES_SCHEMA,
}


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return `<input_dir>/<name>.parquet`, or the path of the table's latest commit if only that exists."""
    store = Store(spark, input_dir)
    parquet_path = store.path(f"{name}.parquet")
    latest_commit = (
        None if files.exists(spark, parquet_path) else store.table(name).newest()
    )
    return latest_commit.path if latest_commit else parquet_path


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): (
            UTC_TIME if field.dataType == TimestampType() else field.dataType
        )
        for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "absent"
        )
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaError(
            f"Table {name} does not match its declared schema: {'; '.join(mismatches)}."
        )


def load_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Load an input table by name, with exactly its declared columns."""
    path = resolve_table_path(spark, input_dir, name)
    df = spark.read.parquet(path)
    if df.schema == SCHEMAS[name]:
        return df
    validate_schema(name, df.schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_fingerprint(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return a hash that changes whenever one of the table's files is added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(resolve_table_path(spark, input_dir, name))
    return files_df.selectExpr(
        "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, from either a directory that receives new files or a single file.

    Existing files must match the declared schema.
    """
    path = resolve_table_path(spark, input_dir, name)
    if any(
        not child.startswith(("_", ".")) for child in files.list_directory(spark, path)
    ):
        validate_schema(name, spark.read.parquet(path).schema)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_directory(spark, path):
        return reader.parquet(path)
    # The file source accepts only directories and globs, so match the single file with a glob.
    directory, _, file_name = path.rpartition("/")
    return reader.parquet(f"{directory}/{{{file_name}}}")
