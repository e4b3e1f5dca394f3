"""Input readers and SQL fragments shared across query modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.versions import ChangeLog
from tierline.sources.datasets import read_dataset

# Selects the first load for queries that split the retail feeds into two successive loads.
FIRST_LOAD_CONDITION = "load_time < TIMESTAMP_NTZ '2022-01-01 00:00:00'"


def read_archived_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the archived CSV files for one landing folder."""
    return read_dataset(spark, data_dir, "landing_files").where(
        F.col("folder") == folder
    )


def read_payroll_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    """Read the change log of the payroll employee table."""
    return ChangeLog(read_dataset(spark, data_dir, "payroll_changes"), ["emp_id"])


DATED_LINES_CTE = r"""
dated_lines AS (
    SELECT *, CASE WHEN regexp_full_match(invoicedate, '\d\d?-\d\d?-\d{4} \d\d?\.\d\d?')
                   THEN try_strptime(invoicedate, '%d-%m-%Y %H.%M')::DATE END AS invoice_date
    FROM invoice_feed)"""

FACT_CTE = f"""{DATED_LINES_CTE},
fact AS (
    SELECT * FROM dated_lines WHERE invoiceno IS NOT NULL AND quantity > 0
    QUALIFY row_number() OVER (
        PARTITION BY invoiceno, stockcode, invoice_date ORDER BY load_time DESC, line_id DESC) = 1)"""

READINGS_CTE = """
readings AS (
    SELECT * FROM bpm_readings
    WHERE device_id IS NOT NULL AND reading_time IS NOT NULL AND isfinite(heart_rate) AND heart_rate > 0
    QUALIFY row_number() OVER (PARTITION BY device_id, reading_time ORDER BY received_at, heart_rate) = 1)"""

SESSIONS_CTE = """
all_sessions AS (
    SELECT user_id, workout_id, session_id,
           min(event_time) FILTER (action = 'start') AS start_time,
           min(event_time) FILTER (action = 'stop') AS stop_time
    FROM workout_events
    WHERE user_id IS NOT NULL AND workout_id IS NOT NULL AND session_id IS NOT NULL
      AND event_time IS NOT NULL AND action IN ('start', 'stop')
    GROUP BY ALL),
sessions AS (SELECT * FROM all_sessions WHERE stop_time > start_time)"""

VISITS_CTE = """
all_visits AS (
    SELECT mac_address, gym, login_time, max(logout_time) AS logout_time FROM gym_visits
    WHERE mac_address IS NOT NULL AND gym IS NOT NULL AND login_time IS NOT NULL
    GROUP BY ALL),
visits AS (SELECT * FROM all_visits WHERE logout_time > login_time)"""

_OWNERS_CTE = """
{name} AS (
    SELECT {key}, user_id FROM device_registrations WHERE {key} IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY registration_timestamp DESC NULLS LAST, user_id DESC) = 1)"""
DEVICE_OWNERS_CTE = _OWNERS_CTE.format(name="device_owners", key="device_id")
ADDRESS_OWNERS_CTE = _OWNERS_CTE.format(name="address_owners", key="mac_address")

PROFILES_CTE = """
profiles AS (
    SELECT * FROM profile_changes WHERE user_id IS NOT NULL AND user_type IN ('new', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, message_id DESC) = 1
        AND user_type <> 'delete')"""

PAYROLL_STATE_SQL = """
    SELECT * FROM payroll_changes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY version_no DESC) = 1 AND op <> 'delete'"""
PAYROLL_CTE = f"payroll AS ({PAYROLL_STATE_SQL.format(condition='true')})"

CSV_CTE = r"""
csv_files AS (
    SELECT file_id, folder, arrived_at, list_transform(
        list_filter(string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?(\n|$)'), lambda l: l <> ''),
        lambda l: list_transform(
            regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))) AS lines
    FROM landing_files),
csv_records AS (SELECT file_id, folder, arrived_at, lines[1] AS header, unnest(lines[2:]) AS fields FROM csv_files),
csv_columns AS (SELECT file_id, folder, arrived_at, unnest(lines[1]) AS column_name FROM csv_files),
csv_cells AS (
    SELECT file_id, folder, arrived_at, unnest(header) AS column_name, unnest(fields) AS value FROM csv_records)"""

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?\d+(\.\d+)?",
    "boolean": "(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
}


def field_sql(column_name: str) -> str:
    """Build a SQL expression that extracts a raw field from `csv_records` by column name."""
    return f"fields[list_position(header, '{column_name}')]"


def strict_cast_sql(expr: str, type_name: str) -> str:
    """Build a SQL expression that strictly casts a string, returning NULL if it is invalid for the type."""
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}') THEN try_cast({expr} AS {type_name}) END"


def type_mismatch_sql(expr: str, type_name: str) -> str:
    """Build a SQL predicate that is true when a non-null string fails the strict cast."""
    return f"({expr} IS NOT NULL AND {strict_cast_sql(expr, type_name)} IS NULL)"
