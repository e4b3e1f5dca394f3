"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "_row",
    "score",
    "size",
    "words",
    "fingerprint",
    "text_hash",
    "spans",
    "rank",
    "n_tokens",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "min", "tur", "es", "pa", "ri", "son", "vel", "é")
_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        is_common = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(num_words)))


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\r\n\v\f ", None, None),
    (4, "one", "en", "b"),
    (5, "Two WORDS", "en", "b"),
    (6, "ÉCOLE école İstanbul ΣΑΣ 東京 😀😀 a b a b nul\x00byte", "xx", "é"),
    (7, generate_text(7, 60), "en", "a"),
    (7, generate_text(7, 60), "en", "a"),
    (7, generate_text(8, 40), "en", "b"),
    (None, generate_text(9, 30), "en", None),
    (None, generate_text(10, 35), None, "a"),
    (-(2**63), generate_text(11, 30_000), "en", "c"),
    (2**63 - 1, "x" * 200_000, "en", "c"),
    (8, "la " * 5_000, "en", ""),
]


def create_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and optional language and source."""
    defaults = {"lang": "en", "source": "web"}
    table = pa.Table.from_pylist(
        [defaults | dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(partitions)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` with `CONFLICTING_COLUMNS` appended."""
    return create_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_dataset_columns(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet dataset as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InArrow", "InPandas"))
