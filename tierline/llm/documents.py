"""Helpers for word counts, document keys and passing input columns through an operator."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column
from tierline.operators.joins import fits_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The hash distinguishes different texts with duplicate or null ids.
KEY = ["doc_id", "text_hash"]

_ROW_COLUMN = "_row"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's `KEY` columns."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap `columns` in a generator so that each is evaluated once per row.

    The optimizer inlines an expression into every filter and join condition that references it, regardless
    of cost. A generator acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def pack_columns(docs: DataFrame) -> Column:
    """Pack all columns of `docs` into a struct to avoid name collisions with an operator's columns."""
    return F.struct(*map(column, docs.columns)).alias(_ROW_COLUMN)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the struct from `pack_columns` and append `result_cols`, which replace columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema[_ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(_ROW_COLUMN)[name].alias(name) for name in passthrough_cols),
        *result_cols
    )


def deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Keep one row per `KEY`, choosing the row whose JSON representation sorts first."""
    keyed_docs = docs.select(pack_columns(docs), *key_columns())
    return unpack_columns(
        keyed_docs.groupBy(*KEY).agg(
            F.min_by(_ROW_COLUMN, F.to_json(_ROW_COLUMN)).alias(_ROW_COLUMN)
        )
    )


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `KEY` is in `keys`. `keys` should be cheap to evaluate twice."""
    return _join_keys(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `KEY` is not in `keys`. `keys` should be cheap to evaluate twice."""
    return _join_keys(docs, keys, "left_anti")


def _join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(*KEY).alias("keys")
    join_condition = F.expr(
        "docs.doc_id <=> keys.doc_id AND xxhash64(docs.text) = keys.text_hash"
    )
    return docs.alias("docs").join(
        F.broadcast(keys) if fits_broadcast(keys) else keys, join_condition, how
    )


def sample_short_texts(
    df: DataFrame, col_name: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` rows from across `df` where `col_name` is non-empty and at most `max_bytes` long.

    Texts are deduplicated so that repeats cannot dominate. Sampling is hash-based and independent of partitioning.
    """
    modulus = max(math.ceil(df.count() / max_rows), 1)
    text_hash = F.xxhash64(col_name)
    sampled = df.where(
        F.octet_length(col_name).between(1, max_bytes) & (text_hash % modulus == 0)
    )
    return sampled.dropDuplicates([col_name]).orderBy(text_hash).limit(max_rows)
