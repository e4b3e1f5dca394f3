"""SQL quoting for identifiers and literals that come from data or from a caller."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return F.col(identifier(name))


def text_literal(value: str | None) -> str:
    """Quote `value` as a SQL string literal, for statements that do not support parameter binding."""
    if value is None:
        return "NULL"
    # Spark applies variable substitution to ${name} even inside string literals.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
