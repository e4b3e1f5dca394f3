"""Reports and data quality checks for the retail tables."""

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.dedup import latest_per_key, top_per_key
from tierline.operators.joins import drill_across
from tierline.operators.quality import rule_metrics
from tierline.operators.windows import join_as_of, with_nth_values
from tierline.plans.retail import layers
from tierline.session import cached, materialize
from tierline.tables.table import Table


def expectation_report(
    raw_customers_df: DataFrame, raw_invoices_df: DataFrame
) -> DataFrame:
    """Count passed and dropped rows per quality rule and load."""
    customer_metrics_df = rule_metrics(
        layers.standardize_customers(raw_customers_df),
        layers.CUSTOMER_RULES,
        ["load_time"],
    )
    invoice_metrics_df = rule_metrics(
        layers.standardize_invoices(raw_invoices_df),
        layers.INVOICE_RULES,
        ["load_time"],
    )
    return customer_metrics_df.unionByName(invoice_metrics_df)


def reconcile_layers(raw_invoices_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Reconcile row counts per load: every bronze line is dropped, superseded or present in the fact table."""
    metrics_df = rule_metrics(
        layers.standardize_invoices(raw_invoices_df),
        layers.INVOICE_RULES,
        ["load_time"],
    )
    fact_rows_df = fact_df.selectExpr(
        "load_time", "1 AS fact_rows", "int(invoice_date IS NULL) AS undated_fact_rows"
    )
    counts_df = drill_across(
        [metrics_df.select("load_time", "passed_rows", "dropped_rows"), fact_rows_df],
        ["load_time"],
    )
    return counts_df.selectExpr(
        "load_time",
        "passed_rows + dropped_rows AS bronze_rows",
        "dropped_rows",
        "passed_rows - fact_rows AS superseded_rows",
        "fact_rows",
        "undated_fact_rows",
    )


def top_products(fact_df: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` products by units sold for each country and year, including ties."""
    group_keys = ["country", "invoice_year", "stock_code"]
    units_df = (
        fact_df.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units"))
    )
    return top_per_key(
        units_df, ["country", "invoice_year"], "units", top_k, "units_rank"
    )


def sales_by_customer_version(fact_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate sales by customer and by the customer's name as of each line's load time."""
    version_keys = ["customer_id", "load_time"]
    names_df = latest_per_key(
        customers_df, version_keys, layers.customer_changes(customers_df).order
    ).select(*version_keys, "customer_name")
    sales_df = fact_df.groupBy(*version_keys).agg(
        F.count("*").alias("lines"), F.sum(layers.line_amount()).alias("amount")
    )
    joined_df = join_as_of(
        materialize(sales_df), names_df, ["customer_id"], "load_time", "version"
    )
    has_version = F.col("version").isNotNull().alias("known")
    return joined_df.groupBy("customer_id", has_version, "version.customer_name").agg(
        F.sum("lines").alias("line_count"), F.sum("amount").alias("amount")
    )


def customer_daily_units(fact_df: DataFrame) -> DataFrame:
    """Sum units by customer and date, adding the units from the customer's first, second and last purchase dates."""
    group_keys = ["customer_id", "invoice_date"]
    units_df = (
        fact_df.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units"))
    )
    positions = {"first_units": 1, "second_units": 2, "last_units": -1}
    return with_nth_values(
        units_df, ["customer_id"], ["invoice_date"], "units", positions
    )


def write_sales_reports(
    fact_df: DataFrame,
    target_table: Table,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> Table:
    """Write sales by country, product and month, caching `fact_df` at `storage_level` so it is computed once."""
    groupings = {
        "country": F.col("country"),
        "product": F.col("stock_code"),
        "month": F.substring(F.col("invoice_date").cast("string"), 1, len("yyyy-MM")),
    }
    with cached(
        fact_df.withColumns(groupings).select(*groupings, "invoice_no", "quantity"),
        storage_level,
    ) as cached_df:
        report_dfs = [
            cached_df.groupBy(
                F.lit(name).alias("report"), F.col(name).alias("group_value")
            ).agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.count_distinct("invoice_no").alias("invoice_count"),
            )
            for name in groupings
        ]
        return target_table.replace(reduce(DataFrame.union, report_dfs))
