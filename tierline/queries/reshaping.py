"""Queries using arrays, pivots and user-defined functions."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.udfs import register_squares
from tierline.operators.reshape import collect_sets, pivot_sum, unpivot
from tierline.plans.retail import layers
from tierline.queries.common import FACT_CTE
from tierline.sources.datasets import read_dataset


def skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the skills array into one row per employee and array element."""
    return read_dataset(spark, data_dir, "employees").select(
        "emp_id", "name", F.explode("skills").alias("skill")
    )


SKILL_ROWS_SQL = "SELECT emp_id, name, unnest(skills) AS skill FROM employees"


def flattened_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each employee's nested skill arrays. The result is null if any inner array is null."""
    employees = read_dataset(spark, data_dir, "employees")
    return employees.select("emp_id", "name", F.flatten("skill_groups").alias("skill"))


FLATTENED_SKILLS_SQL = """
SELECT emp_id, name, CASE WHEN list_count(skill_groups) = len(skill_groups) THEN flatten(skill_groups) END AS skill
FROM employees
"""


def department_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each department's distinct employee names and skills into sorted arrays."""
    array_cols = {"unique_names": F.array("name"), "unique_skills": F.col("skills")}
    return collect_sets(
        read_dataset(spark, data_dir, "employees"), ["dept_id"], array_cols
    )


DEPARTMENT_SETS_SQL = """
SELECT dept_id, list_sort(list_distinct(list(name))) AS unique_names,
       list_sort(list_distinct(flatten(list(coalesce(skills, []))))) AS unique_skills
FROM employees GROUP BY ALL
"""


def monthly_sales_by_country(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("United Kingdom", "France", "Australia"),
) -> DataFrame:
    """Pivot monthly sales into one column per country in `countries`."""
    fact = layers.build_invoice_fact(
        read_dataset(spark, data_dir, "invoice_feed")
    ).where("invoice_date IS NOT NULL")
    column_names = {
        country: re.sub(r"\W+", "_", country.lower()) for country in countries
    }
    return pivot_sum(
        fact,
        ["invoice_year", "invoice_month"],
        "country",
        column_names,
        layers.line_amount(),
    )


MONTHLY_SALES_BY_COUNTRY_SQL = f"""
WITH {FACT_CTE}
SELECT year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
       sum(quantity * unitprice) FILTER (country = 'United Kingdom') AS united_kingdom,
       sum(quantity * unitprice) FILTER (country = 'France') AS france,
       sum(quantity * unitprice) FILTER (country = 'Australia') AS australia
FROM fact WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def employee_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each employee's age and salary into (measure, amount) rows."""
    return unpivot(
        read_dataset(spark, data_dir, "employees"),
        ["emp_id"],
        ["age", "salary"],
        "measure",
        "amount",
    )


EMPLOYEE_MEASURES_SQL = """
SELECT emp_id, 'age' AS measure, age::DOUBLE AS amount FROM employees WHERE age IS NOT NULL
UNION ALL SELECT emp_id, 'salary', salary FROM employees WHERE salary IS NOT NULL
"""


def squared_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each invoice line's quantity with both a SQL UDF and the equivalent Python UDF."""
    register_squares(spark)
    return read_dataset(spark, data_dir, "invoice_feed").selectExpr(
        "line_id",
        "quantity",
        "square_sql(quantity) AS square_sql",
        "square_python(quantity) AS square_python",
    )


SQUARED_QUANTITIES_SQL = """
SELECT line_id, quantity, try_cast(quantity::BIGINT * quantity AS INT) AS square_sql, square_sql AS square_python
FROM invoice_feed
"""
