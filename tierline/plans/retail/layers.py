"""Schemas and transformations for the retail tables, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import parse_day_first
from tierline.operators.changes import ChangeFeed
from tierline.operators.dedup import latest_per_key
from tierline.operators.quality import expect_or_drop

# Headers and types of the CSV files that the stores deliver.
CUSTOMER_COLUMNS = {"CustomerID": "bigint", "CustomerName": "string"}
INVOICE_COLUMNS = {
    "InvoiceNo": "bigint",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "int",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "bigint",
    "Country": "string",
}

# Data quality rules that a row must pass to be loaded into silver.
CUSTOMER_RULES = {"valid_customer": "customer_id IS NOT NULL"}
INVOICE_RULES = {"valid_invoice_and_qty": "invoice_no IS NOT NULL AND quantity > 0"}

FACT_KEY = ("invoice_no", "stock_code", "invoice_date")
INVOICE_PARTITIONS = ("invoice_year", "country")

# Bronze-to-silver column renames, and the columns of a silver invoice line.
_SILVER_NAMES = {
    "customerid": "customer_id",
    "customername": "customer_name",
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "unitprice": "unit_price",
}
_SILVER_INVOICE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "invoice_year",
    "invoice_month",
    "load_time",
)


def _tiebreaker_columns(df: DataFrame) -> list[str]:
    """Return the columns that break ties within a load: `line_id` for typed feeds, none for CSV files."""
    return ["line_id"] if "line_id" in df.columns else []


def standardize_customers(raw_df: DataFrame) -> DataFrame:
    """Map bronze customers to the silver schema without filtering."""
    customers_df = raw_df.withColumnsRenamed(_SILVER_NAMES)
    return customers_df.select(
        "customer_id", "customer_name", "load_time", *_tiebreaker_columns(raw_df)
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Standardize bronze customers and drop rows that fail the quality rules."""
    return expect_or_drop(standardize_customers(raw_df), CUSTOMER_RULES)


def customer_changes(customers_df: DataFrame) -> ChangeFeed:
    """Define the change feed for clean customers, tracking `customer_name` by `load_time`."""
    return ChangeFeed(
        ["customer_id"],
        ["customer_name"],
        "load_time",
        _tiebreaker_columns(customers_df),
    )


def with_invoice_date(raw_df: DataFrame) -> DataFrame:
    """Add `invoice_date`, `invoice_year` and `invoice_month`; all null if the date cannot be parsed."""
    parsed_df = raw_df.withColumn("invoice_date", parse_day_first(F.col("invoicedate")))
    return parsed_df.withColumns(
        {
            "invoice_year": F.year("invoice_date"),
            "invoice_month": F.month("invoice_date"),
        }
    )


def standardize_invoices(raw_df: DataFrame) -> DataFrame:
    """Parse dates and map bronze invoice lines to the silver schema without filtering."""
    lines = with_invoice_date(raw_df).withColumnsRenamed(_SILVER_NAMES)
    return lines.select(*_SILVER_INVOICE_COLUMNS, *_tiebreaker_columns(raw_df))


def clean_invoices(raw_df: DataFrame) -> DataFrame:
    """Standardize bronze invoice lines and drop rows that fail the quality rules."""
    return expect_or_drop(standardize_invoices(raw_df), INVOICE_RULES)


def winning_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate clean lines by invoice, product and date, keeping the line from the latest load.

    Ties within a load are broken by the highest `line_id` or, if it is absent, the greatest column values.
    """
    tiebreakers = _tiebreaker_columns(lines) or [
        "quantity",
        "unit_price",
        "country",
        "customer_id",
        "description",
    ]
    return latest_per_key(lines, FACT_KEY, ["load_time", *tiebreakers])


def build_invoice_fact(raw_df: DataFrame) -> DataFrame:
    """Build the invoice fact from all raw lines in a single batch."""
    return winning_lines(clean_invoices(raw_df))


def line_amount() -> Column:
    """Return quantity times unit price, or null if the price is missing."""
    return F.col("quantity") * F.col("unit_price")


def totals_by_country(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and amount by country."""
    return lines.groupBy("country").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
    )


def sales_by(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `line_count` and `total_sales` by `keys`, rounding to cents only after summing."""
    return fact_df.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.round(F.sum(line_amount()), 2).alias("total_sales"),
    )


def daily_sales(fact_df: DataFrame, country: str, year: int) -> DataFrame:
    """Aggregate daily sales for one country and year.

    The filter applies to the fact rather than to raw lines because corrections can change the country.
    """
    filtered_df = fact_df.where(
        (F.col("country") == country) & (F.col("invoice_year") == year)
    )
    return sales_by(
        filtered_df, ["country", "invoice_year", "invoice_month", "invoice_date"]
    ).drop("line_count")
