"""Parse CSV lines and resolve fields by name against each file's header.

Spark's CSV reader resolves fields by position, so a file with reordered or missing columns silently puts
values into the wrong columns. Here files are read as plain lines, which keeps large files splittable,
and every line includes its file's header. The dialect is comma-separated with double-quote
quoting and one record per line; byte-order marks, empty lines and extra fields are ignored.

A *lines* DataFrame has the string array columns `header` and `fields`, plus an `is_record` flag. Each
file also produces one marker row (`is_record` false, no fields), so files without records still appear.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = ("header", "is_record", "fields")

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*+)"


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into string fields. Most lines have no quotes and skip the regex extraction."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def field_at(index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get("fields", index), F.lit(""))


def field_by_name(header_name: str) -> Column:
    """Return the field with the given header name, or null if it is empty or missing."""
    return field_at(_header_index(header_name))


def fields_by_name(header_names: Iterable[str]) -> Column:
    """Return an array of `field_by_name` values. Generated code size is independent of the number of names."""
    names = F.lit(list(header_names)).cast("array<string>")
    values = F.transform(names, lambda name: F.get("fields", _header_index(name)))
    # Reference `fields` twice; otherwise Spark inlines the split and repeats it for every name.
    return F.when(
        F.isnotnull("fields"),
        F.transform(values, lambda text: F.when(F.octet_length(text) > 0, text)),
    )


def with_fields(df: DataFrame, line: Column, is_record: Column) -> DataFrame:
    """Build a lines DataFrame by adding `is_record` and `fields` to rows that already have a `header`."""
    return df.withColumns(
        {"is_record": is_record, "fields": F.when(is_record, split_fields(line))}
    )


def explode_lines(files: DataFrame, text: str) -> DataFrame:
    """Explode the whole-file contents in column `text` into a lines DataFrame, preserving the other columns."""
    passthrough_cols = [name for name in files.columns if name != text]
    split_files = files.select(
        *passthrough_cols,
        F.regexp_extract(text, _FIRST_LINE_PATTERN, 1).alias("_first"),
        F.split(F.regexp_replace(text, _FIRST_LINE_PATTERN, ""), "\n").alias("_rest"),
    ).withColumn("header", split_fields(strip_trailing_cr(F.col("_first"))))
    # The body starts with the header's line ending, so the first element is empty and becomes the file's marker row.
    lines = split_files.select(
        *passthrough_cols, "header", F.posexplode("_rest").alias("_number", "_line")
    )
    lines = lines.where((F.col("_number") == 0) | ~F.col("_line").isin("", "\r"))
    lines = lines.withColumn("_line", strip_trailing_cr(F.col("_line")))
    return with_fields(lines, F.col("_line"), F.col("_number") > 0).drop(
        "_number", "_line"
    )


def _header_index(header_name: Column | str) -> Column:
    return F.array_position("header", header_name).cast("int") - 1


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.like('"%"'), unquoted).otherwise(text)
