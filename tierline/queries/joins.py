"""Join queries covering join types, join strategies and dimensional schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.joins import (
    join_star_schema,
    join_dimension,
    join_large,
    join_salted,
    anti_join,
)
from tierline.operators.reshape import count_grid
from tierline.plans.retail import layers
from tierline.plans.wearables import insights, silver
from tierline.queries.common import (
    ADDRESS_OWNERS_CTE,
    DEVICE_OWNERS_CTE,
    READINGS_CTE,
    SESSIONS_CTE,
    VISITS_CTE,
)
from tierline.sources.datasets import read_dataset
from tierline.tables.catalog import create_bucketed_table
from tierline.tables.warehouse import Warehouse


def _join_employees_to_departments(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    employees = read_dataset(spark, data_dir, "employees").select(
        "emp_id", "name", "dept_id"
    )
    departments = read_dataset(spark, data_dir, "departments").withColumn(
        "known_dept_id", F.col("dept_id")
    )
    return join_dimension(employees, departments, ["dept_id"], how)


def employees_in_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join: return employees that match a department, with the department name."""
    return _join_employees_to_departments(spark, data_dir, "inner").select(
        "emp_id", "name", "dept_name"
    )


EMPLOYEES_IN_DEPARTMENTS_SQL = (
    "SELECT emp_id, name, dept_name FROM employees JOIN departments USING (dept_id)"
)


def all_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join: return every employee with their department name, or null if unmatched."""
    return _join_employees_to_departments(spark, data_dir, "left").select(
        "emp_id", "name", "dept_id", "dept_name"
    )


ALL_EMPLOYEES_SQL = "SELECT emp_id, name, dept_id, dept_name FROM employees LEFT JOIN departments USING (dept_id)"


def all_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join: return every department with its employees, including departments that have none."""
    return _join_employees_to_departments(spark, data_dir, "right").select(
        "emp_id", "name", "dept_id", "dept_name"
    )


ALL_DEPARTMENTS_SQL = """
SELECT emp_id, name, d.dept_id, dept_name FROM employees e RIGHT JOIN departments d ON e.dept_id = d.dept_id
"""


def all_employees_and_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join: return all employees and departments. `dept_id` comes from the departments table."""
    joined = _join_employees_to_departments(spark, data_dir, "full")
    return joined.selectExpr("emp_id", "name", "known_dept_id AS dept_id", "dept_name")


ALL_EMPLOYEES_AND_DEPARTMENTS_SQL = """
SELECT emp_id, name, d.dept_id, dept_name FROM employees e FULL JOIN departments d ON e.dept_id = d.dept_id
"""


def product_country_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines per product and country, including combinations with no sales."""
    lines = read_dataset(spark, data_dir, "invoice_feed").withColumnRenamed(
        "stockcode", "stock_code"
    )
    return count_grid(lines, "stock_code", "country", "line_count")


PRODUCT_COUNTRY_GRID_SQL = """
WITH sold AS (SELECT stockcode AS stock_code, country, count(*) AS n FROM invoice_feed GROUP BY ALL),
grid AS (
    SELECT stock_code, unnest((SELECT list(DISTINCT country) FROM sold WHERE country IS NOT NULL)) AS country
    FROM (SELECT DISTINCT stock_code FROM sold WHERE stock_code IS NOT NULL))
SELECT stock_code, country, coalesce(n, 0) AS line_count FROM grid LEFT JOIN sold USING (stock_code, country)
"""


def unregistered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti join: return devices that have heart rate readings but no registration."""
    device_stats = (
        read_dataset(spark, data_dir, "bpm_readings")
        .where("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return anti_join(
        device_stats,
        read_dataset(spark, data_dir, "device_registrations"),
        ["device_id"],
    )


UNREGISTERED_DEVICES_SQL = """
SELECT device_id, count(*) AS reading_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM bpm_readings ANTI JOIN device_registrations USING (device_id) WHERE device_id IS NOT NULL GROUP BY ALL
"""


def readings_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salted join: add the device owner to each reading, salting the skewed `device_id` join key.

    The salt uses the row index within the source file, so duplicate readings are also spread across partitions.
    """
    readings = read_dataset(spark, data_dir, "bpm_readings").withColumn(
        "place", F.col("_metadata.row_index")
    )
    owners = silver.owners(
        read_dataset(spark, data_dir, "device_registrations"), "device_id"
    )
    joined = join_salted(
        readings, owners, ["device_id"], spread_by=["reading_time", "place"]
    )
    return joined.select("device_id", "reading_time", "heart_rate", "user_id")


READINGS_WITH_OWNERS_SQL = f"""
WITH {DEVICE_OWNERS_CTE}
SELECT device_id, reading_time, heart_rate, user_id FROM bpm_readings LEFT JOIN device_owners USING (device_id)
"""


def order_totals(
    spark: SparkSession, data_dir: str, strategy: str | None = None
) -> DataFrame:
    """Large-table join: return each order with its line item totals, aggregated before the join."""
    revenue = F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount")))
    totals = (
        read_dataset(spark, data_dir, "lineitem")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.count("*").alias("line_count"), revenue.alias("revenue"))
    )
    orders = read_dataset(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    return join_large(orders, totals, ["o_orderkey"], strategy=strategy)


ORDER_TOTALS_SQL = """
SELECT o_orderkey, o_custkey, count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
"""


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort-merge join, for inputs of any size: summarize days from order to last shipment per order priority."""
    last_ship_dates = (
        read_dataset(spark, data_dir, "lineitem")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.max("l_shipdate").alias("shipped"))
    )
    joined = join_large(
        read_dataset(spark, data_dir, "orders"),
        last_ship_dates,
        ["o_orderkey"],
        strategy="merge",
    )
    delay_days = F.datediff("shipped", "o_orderdate")
    return joined.groupBy("o_orderpriority").agg(
        F.count("*").alias("order_count"),
        F.avg(delay_days).alias("avg_days"),
        F.max(delay_days).alias("max_days"),
    )


SHIPPING_DELAYS_SQL = """
WITH delays AS (
    SELECT o_orderkey, o_orderpriority, max(l_shipdate::DATE - o_orderdate::DATE)::INT AS days
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY ALL)
SELECT o_orderpriority, count(*) AS order_count, avg(days) AS avg_days, max(days) AS max_days FROM delays GROUP BY ALL
"""


def _aggregate_orders(
    spark: SparkSession, data_dir: str, *keys: str | Column
) -> DataFrame:
    orders = read_dataset(spark, data_dir, "orders")
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"), F.sum("o_totalprice").alias("amount")
    )


def _roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("order_count").alias("order_count"), F.sum("amount").alias("amount")
    )


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled hash join: aggregate orders per market segment.

    This strategy avoids a sort when the build side is too large to broadcast.
    """
    customers = read_dataset(spark, data_dir, "customer").selectExpr(
        "c_custkey AS o_custkey", "c_mktsegment"
    )
    totals = _aggregate_orders(spark, data_dir, "o_custkey")
    return _roll_up_totals(
        join_large(totals, customers, ["o_custkey"], "left", "shuffle_hash"),
        "c_mktsegment",
    )


SEGMENT_TOTALS_SQL = """
SELECT c_mktsegment, count(*) AS order_count, sum(o_totalprice) AS amount
FROM orders LEFT JOIN customer ON c_custkey = o_custkey GROUP BY ALL
"""


def _customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = layers.clean_customers(read_dataset(spark, data_dir, "customer_feed"))
    return layers.customer_changes(customers).current(customers)


_CUSTOMER_NAMES_CTE = """
names AS (
    SELECT customerid, customername FROM customer_feed WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY load_time DESC, line_id DESC) = 1)"""


def lines_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive skew join: add the customer name to each invoice line, letting AQE split skewed partitions.

    AQE only splits them when both join sides read directly from a shuffle, so the names are materialized first.
    """
    names = (
        Warehouse.scratch(spark)
        .table("customer_names")
        .replace(_customer_names(spark, data_dir))
        .read()
    )
    lines = read_dataset(spark, data_dir, "invoice_feed").selectExpr(
        "line_id", "customerid AS customer_id"
    )
    return join_large(lines, names, ["customer_id"], "left").select(
        "line_id", "customer_id", "customer_name"
    )


LINES_WITH_NAMES_SQL = f"""
WITH {_CUSTOMER_NAMES_CTE}
SELECT line_id, customerid AS customer_id, customername AS customer_name
FROM invoice_feed LEFT JOIN names USING (customerid)
"""


def customer_totals(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Bucketed join: return line counts and units per customer, bucketing both tables to avoid a shuffle."""
    warehouse = Warehouse.scratch(spark)
    keys = ["customer_id"]
    feed = read_dataset(spark, data_dir, "invoice_feed").withColumnRenamed(
        "customerid", "customer_id"
    )
    lines = create_bucketed_table(
        feed, warehouse.qualified("invoice_lines"), keys, buckets
    )
    names = create_bucketed_table(
        _customer_names(spark, data_dir),
        warehouse.qualified("customers"),
        keys,
        buckets,
    )
    totals = lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    return join_large(
        names.select(*keys, "customer_name"), totals, keys, strategy="merge"
    )


CUSTOMER_TOTALS_SQL = f"""
WITH {_CUSTOMER_NAMES_CTE}
SELECT customerid AS customer_id, customername AS customer_name, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM invoice_feed JOIN names USING (customerid) GROUP BY ALL
"""


def sales_by_brand_and_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema join: aggregate line items by part brand and supplier nation."""
    lines = read_dataset(spark, data_dir, "lineitem").select(
        "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"
    )
    dimensions = {
        "l_suppkey": read_dataset(spark, data_dir, "supplier").selectExpr(
            "s_suppkey AS l_suppkey", "s_nationkey"
        ),
        "l_partkey": read_dataset(spark, data_dir, "part").selectExpr(
            "p_partkey AS l_partkey", "p_brand"
        ),
    }
    return (
        join_star_schema(lines, dimensions)
        .groupBy("p_brand", "s_nationkey")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("l_quantity").alias("quantity"),
            F.sum("l_extendedprice").alias("amount"),
        )
    )


SALES_BY_BRAND_AND_NATION_SQL = """
SELECT p_brand, s_nationkey, count(*) AS line_count, sum(l_quantity) AS quantity, sum(l_extendedprice) AS amount
FROM lineitem LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey GROUP BY ALL
"""


def orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snowflake schema join: aggregate orders by region, nation and year.

    The dimensions are denormalized first, so the facts, pre-aggregated per customer and year, are joined only once.
    """
    regions = read_dataset(spark, data_dir, "region").selectExpr(
        "r_regionkey AS n_regionkey", "r_name"
    )
    nations = read_dataset(spark, data_dir, "nation").join(
        regions, "n_regionkey", "left"
    )
    geography = nations.selectExpr("n_nationkey AS c_nationkey", "r_name", "n_name")
    customers = read_dataset(spark, data_dir, "customer").selectExpr(
        "c_custkey AS o_custkey", "c_nationkey"
    )
    totals = _aggregate_orders(
        spark, data_dir, "o_custkey", F.year("o_orderdate").alias("order_year")
    )
    joined = join_large(
        totals,
        join_dimension(customers, geography, ["c_nationkey"]),
        ["o_custkey"],
        "left",
    )
    return _roll_up_totals(joined, "r_name", "n_name", "order_year")


ORDERS_BY_REGION_SQL = """
SELECT r_name, n_name, year(o_orderdate)::INT AS order_year, count(*) AS order_count, sum(o_totalprice) AS amount
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
"""


def activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Galaxy schema join: count readings, visits and sessions per user via the shared registrations dimension."""
    registrations = read_dataset(spark, data_dir, "device_registrations")
    return insights.activity_counts(
        silver.filter_valid_readings(read_dataset(spark, data_dir, "bpm_readings"))
        .select(*silver.READING_KEY)
        .distinct(),
        silver.clean_visits(read_dataset(spark, data_dir, "gym_visits")),
        silver.sessions(read_dataset(spark, data_dir, "workout_events")),
        silver.owners(registrations, "device_id"),
        silver.owners(registrations, "mac_address"),
    )


ACTIVITY_PER_USER_SQL = f"""
WITH {READINGS_CTE}, {VISITS_CTE}, {SESSIONS_CTE}, {DEVICE_OWNERS_CTE}, {ADDRESS_OWNERS_CTE},
activity AS (
    SELECT user_id, 'reading' AS kind FROM readings JOIN device_owners USING (device_id)
    UNION ALL SELECT user_id, 'visit' FROM visits JOIN address_owners USING (mac_address)
    UNION ALL SELECT user_id, 'session' FROM sessions)
SELECT user_id, count(*) FILTER (kind = 'reading') AS reading_count,
       count(*) FILTER (kind = 'visit') AS visit_count, count(*) FILTER (kind = 'session') AS session_count
FROM activity GROUP BY ALL
"""
