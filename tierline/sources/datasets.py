"""Readers for the input datasets, each stored as a `<name>.parquet` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas pin the types that jobs rely on and avoid a Spark job to read file footers.
SCHEMAS = {
    "landing_files": "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz, csv_text string",
    "invoice_feed": """
        line_id bigint, invoiceno bigint, stockcode string, description string, quantity int,
        invoicedate string, unitprice double, customerid bigint, country string,
        source_file string, load_time timestamp_ntz""",
    "customer_feed": """
        line_id bigint, customerid bigint, customername string, source_file string, load_time timestamp_ntz""",
    "device_registrations": """
        user_id bigint, device_id bigint, mac_address string, registration_timestamp timestamp_ntz""",
    "profile_changes": """
        message_id bigint, user_id bigint, name string, age int, sex string, city string, state string,
        user_type string, changed_at timestamp_ntz""",
    "bpm_readings": "device_id bigint, reading_time timestamp_ntz, heart_rate double, received_at timestamp_ntz",
    "gym_visits": """
        mac_address string, gym string, login_time timestamp_ntz, logout_time timestamp_ntz,
        received_at timestamp_ntz""",
    "workout_events": """
        user_id bigint, workout_id bigint, event_time timestamp_ntz, action string, session_id bigint,
        received_at timestamp_ntz""",
    "topic_records": """
        topic string, partition_no int, offset_no bigint, record_time timestamp_ntz,
        record_key binary, record_value binary""",
    "employees": """
        emp_id bigint, name string, age int, dept_id bigint, salary double,
        skills array<string>, skill_groups array<array<string>>""",
    "departments": "dept_id bigint, dept_name string",
    "payroll_changes": """
        emp_id bigint, version_no bigint, changed_at timestamp_ntz, op string,
        name string, age int, dept_id bigint, salary double""",
}

# By default, a file stream skips files more than a week older than the newest file it has seen.
RETAIN_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**RETAIN_OLD_FILES_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory unless the path is a glob; this glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Batch-read Parquet, ORC, JSON or CSV files with an explicit schema, failing on malformed input."""
    strict_options = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**strict_options | options)
        .load(path)
    )
