"""Scalar UDFs, registered by name for use in SQL queries.

Prefer SQL UDFs: Spark inlines them into the query plan, while Python UDFs serialize each batch
to and from a Python worker.
"""

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import identifier

# Largest integer whose square fits in a signed 32-bit integer.
_MAX_INT32_SQRT = 46_340


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Create or replace a session-scoped SQL function."""
    signature = f"{identifier(name)}({parameters}) RETURNS {return_type}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_squares(spark: SparkSession) -> None:
    """Register `square_sql` and `square_python`, which square a 32-bit integer and return null on overflow."""

    @F.pandas_udf("int")
    def square(values: pd.Series) -> pd.Series:
        safe_values = values.where(
            values.between(-_MAX_INT32_SQRT, _MAX_INT32_SQRT)
        ).astype("Int32")
        return safe_values * safe_values

    register_sql_function(spark, "square_sql", "x INT", "INT", "try_multiply(x, x)")
    spark.udf.register("square_python", square)
