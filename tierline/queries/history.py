"""Time travel queries over the payroll change log."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.versions import OP, VERSION
from tierline.queries.common import PAYROLL_CTE, PAYROLL_STATE_SQL, read_payroll_log
from tierline.tables.versioned import DEFAULT_RETENTION, VersionedTable
from tierline.tables.warehouse import Warehouse

_STATE_COLUMNS = "emp_id, name, age, dept_id, salary"
_VERSION_33_CTE = (
    f"earlier AS ({PAYROLL_STATE_SQL.format(condition='version_no <= 33')})"
)


def _write_payroll_log(spark: SparkSession, data_dir: str) -> VersionedTable:
    log = read_payroll_log(spark, data_dir)
    table = Warehouse.scratch(spark).table("payroll")
    table.append(log.rows)
    return VersionedTable(table, log.keys)


def state_at_version(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """Return the payroll snapshot as of a version."""
    return read_payroll_log(spark, data_dir).state(version=version)


STATE_AT_VERSION_SQL = f"""
SELECT {_STATE_COLUMNS}, version_no FROM ({PAYROLL_STATE_SQL.format(condition="version_no <= 3")})
"""


def state_at_time(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return the payroll snapshot as of a UTC timestamp."""
    return read_payroll_log(spark, data_dir).state(time=time)


STATE_AT_TIME_SQL = f"""
SELECT {_STATE_COLUMNS}, version_no FROM ({PAYROLL_STATE_SQL.format(condition="changed_at <= '2025-01-01'")})
"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payroll version with its commit time, change counts and resulting row count."""
    return read_payroll_log(spark, data_dir).history()


VERSION_HISTORY_SQL = """
WITH spans AS (
    SELECT op, version_no AS since, lead(version_no) OVER (PARTITION BY emp_id ORDER BY version_no) AS until
    FROM payroll_changes),
versions AS (
    SELECT version_no, max(changed_at) AS committed_at, count(*) FILTER (op = 'insert') AS inserts,
           count(*) FILTER (op = 'update') AS updates, count(*) FILTER (op = 'delete') AS deletes
    FROM payroll_changes GROUP BY ALL)
SELECT *, (SELECT count(*) FROM spans
           WHERE op <> 'delete' AND since <= version_no AND (until IS NULL OR until > version_no)) AS live_rows
FROM versions
"""


def restoring_changes(
    spark: SparkSession, data_dir: str, version: int = 33
) -> DataFrame:
    """Restore a stored copy of the payroll to a version and return the changes committed by the restore."""
    payroll = _write_payroll_log(spark, data_dir)
    new_version = payroll.restore(version)
    log = payroll.log
    return log.rows.where(F.col(VERSION) == new_version).select(
        *log.keys, VERSION, OP, *log.values
    )


RESTORING_CHANGES_SQL = f"""
WITH {PAYROLL_CTE}, {_VERSION_33_CTE}
SELECT coalesce(e.emp_id, p.emp_id) AS emp_id, (SELECT max(version_no) + 1 FROM payroll_changes) AS version_no,
       CASE WHEN p.emp_id IS NULL THEN 'insert' WHEN e.emp_id IS NULL THEN 'delete' ELSE 'update' END AS op,
       e.name, e.age, e.dept_id, e.salary
FROM earlier e FULL JOIN payroll p ON e.emp_id = p.emp_id
WHERE (e.emp_id, e.name, e.age, e.dept_id, e.salary) IS DISTINCT FROM (p.emp_id, p.name, p.age, p.dept_id, p.salary)
"""


def pruned_log(
    spark: SparkSession, data_dir: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Prune a stored copy of the payroll log to the rows needed for time travel within the retention period."""
    payroll = _write_payroll_log(spark, data_dir)
    payroll.prune(retention)
    return payroll.log.rows


_CUTOFF = "(SELECT max(changed_at) - INTERVAL 168 HOUR FROM payroll_changes)"
PRUNED_LOG_SQL = f"""
SELECT * FROM payroll_changes WHERE changed_at > {_CUTOFF}
UNION ALL ({PAYROLL_STATE_SQL.format(condition=f"changed_at <= {_CUTOFF}")})
"""


def cloned_states(spark: SparkSession, data_dir: str, version: int = 33) -> DataFrame:
    """Shallow and deep clone the payroll at a version, commit later versions to the source, and read all three."""
    warehouse = Warehouse.scratch(spark)
    log = read_payroll_log(spark, data_dir)
    source = warehouse.table("source").declare(log.rows.schema, partition_by=[OP])
    source.append(log.rows.where(F.col(VERSION) <= version))
    source.clone_to(warehouse.table("shallow"), deep=False)
    source.clone_to(warehouse.table("deep"), deep=True)
    source.append(log.rows.where(F.col(VERSION) > version))

    def read_snapshot(table_name: str) -> DataFrame:
        snapshot = VersionedTable(warehouse.table(table_name), log.keys).read()
        return snapshot.select(
            F.lit(table_name).alias("table_name"), *log.keys, *log.values
        )

    return reduce(DataFrame.union, map(read_snapshot, ("source", "shallow", "deep")))


CLONED_STATES_SQL = f"""
WITH {PAYROLL_CTE}, {_VERSION_33_CTE}
SELECT 'source' AS table_name, {_STATE_COLUMNS} FROM payroll
UNION ALL SELECT unnest(['shallow', 'deep']), {_STATE_COLUMNS} FROM earlier
"""
