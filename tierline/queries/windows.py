"""Window functions over entire tables and skewed partition keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.numbers import descending_sort_key
from tierline.functions.times import seconds_between
from tierline.operators.windows import SlicedWindow, Total
from tierline.plans.retail import layers, reports
from tierline.plans.wearables import silver
from tierline.queries.common import FACT_CTE, READINGS_CTE
from tierline.sources.datasets import read_dataset


def salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row number, rank and dense rank across all employees by descending salary."""
    employees = read_dataset(spark, data_dir, "employees").select("emp_id", "salary")
    employees = employees.withColumn("standing", descending_sort_key(F.col("salary")))
    ranked = SlicedWindow.sampled(employees, [], ["standing", "emp_id"]).ranks(
        employees, by=["standing"]
    )
    return ranked.selectExpr(
        "emp_id",
        "salary",
        "row_number AS row_num",
        "rank AS salary_rank",
        "dense_rank AS dense_salary_rank",
    )


SALARY_RANKS_SQL = """
SELECT emp_id, salary, row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS row_num,
       rank() OVER w AS salary_rank, dense_rank() OVER w AS dense_salary_rank
FROM employees WINDOW w AS (ORDER BY salary DESC NULLS LAST)
"""


def neighbouring_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned reading with its device's previous and next heart rates (lag and lead)."""
    raw_readings = read_dataset(spark, data_dir, "bpm_readings")
    window = SlicedWindow.sampled(raw_readings, ["device_id"], ["reading_time"])
    return window.neighbours(
        silver.clean_readings(raw_readings), ["reading_time", "heart_rate"]
    ).select(
        "device_id",
        "reading_time",
        "heart_rate",
        F.col("previous.heart_rate").alias("previous_rate"),
        F.col("next.heart_rate").alias("next_rate"),
        seconds_between(F.col("previous.reading_time"), F.col("reading_time")).alias(
            "seconds_since_previous"
        ),
    )


NEIGHBOURING_RATES_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, reading_time, heart_rate,
       lag(heart_rate) OVER w AS previous_rate, lead(heart_rate) OVER w AS next_rate,
       (epoch_us(reading_time) - epoch_us(lag(reading_time) OVER w)) / 1e6 AS seconds_since_previous
FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY reading_time)
"""


def first_and_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units per customer, with the units from their first, second and last purchase dates."""
    return reports.customer_daily_units(
        layers.build_invoice_fact(read_dataset(spark, data_dir, "invoice_feed"))
    )


FIRST_AND_LAST_DAYS_SQL = f"""
WITH {FACT_CTE},
days AS (
    SELECT customerid AS customer_id, invoice_date, sum(quantity)::BIGINT AS units
    FROM fact WHERE customerid IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT *, first_value(units) OVER w AS first_units, nth_value(units, 2) OVER w AS second_units,
       last_value(units) OVER w AS last_units
FROM days
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def running_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line with its country's running quantity statistics and overall mean quantity."""
    lines = read_dataset(spark, data_dir, "invoice_feed")
    quantity = F.col("quantity")
    running_aggs = {
        "running_count": Total.count(quantity),
        "running_sum": Total.sum(quantity),
        "running_min": Total.min(quantity),
        "running_max": Total.max(quantity),
    }
    country_aggs = {
        "country_count": Total.count(quantity),
        "country_sum": Total.sum(quantity),
    }
    totals = SlicedWindow.sampled(lines, ["country"], ["load_time", "line_id"]).totals(
        lines, running_aggs, country_aggs
    )
    country_avg = F.try_divide("country_sum", "country_count").alias("country_avg")
    return totals.select("line_id", "country", *running_aggs, country_avg)


RUNNING_QUANTITIES_SQL = """
SELECT line_id, country, count(quantity) OVER w AS running_count, (sum(quantity) OVER w)::BIGINT AS running_sum,
       min(quantity) OVER w AS running_min, max(quantity) OVER w AS running_max,
       avg(quantity) OVER (PARTITION BY country) AS country_avg
FROM invoice_feed WINDOW w AS (PARTITION BY country ORDER BY load_time, line_id ROWS UNBOUNDED PRECEDING)
"""
