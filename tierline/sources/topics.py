"""Read and decode message broker records with JSON payloads, and audit their offsets for data loss.

A *records* DataFrame has `topic`, `partition_no`, `offset_no`, `record_time`, `record_key` and
`record_value`. The first three identify a record, and redelivered records are exact duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import identifier
from tierline.functions.text_types import parse_as
from tierline.functions.times import from_epoch_millis, to_utc_ntz
from tierline.operators.windows import SlicedWindow

RECORD_ID_COLUMNS = ("topic", "partition_no", "offset_no")
OK = "ok"
MALFORMED = "malformed"
UNKNOWN_TOPIC = "unknown_topic"

# Maps each topic to its top-level field types. `timestamp_ntz` fields are encoded as epoch milliseconds.
TopicSchemas = Mapping[str, Mapping[str, str]]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_END_SENTINEL = "_end_of_value"


def read_kafka(
    spark: SparkSession, servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream records from Kafka, starting at the earliest offset. Requires Spark's Kafka connector."""
    default_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**default_options | options).load()
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source schema to the records schema."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        to_utc_ntz(F.col("timestamp")).alias("record_time"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def decode(records: DataFrame, schemas: TopicSchemas) -> DataFrame:
    """Add `status` and one typed column per field. Fields shared across topics must have the same type.

    Columns are populated only for records with status `ok`, and only for fields in their topic's schema. Fields
    are parsed as strings and cast individually, so an invalid field becomes null without affecting the others.
    """
    types = {
        name: type_name
        for fields in schemas.values()
        for name, type_name in fields.items()
    }
    topic, payload = F.col("topic"), F.col("_payload")
    status = (
        F.when(~topic.isin(*schemas), UNKNOWN_TOPIC)
        .when(payload.isNull(), MALFORMED)
        .otherwise(OK)
    )

    def get_field(name: str) -> Column:
        return F.when(
            topic.isin(
                [topic_name for topic_name in schemas if name in schemas[topic_name]]
            ),
            payload[name],
        )

    df = _with_payload(records, list(types)).withColumns(
        {"status": status} | {name: get_field(name) for name in types}
    )
    return df.drop("_payload").withColumns(
        {name: _convert(F.col(name), types[name]) for name in types}
    )


def _with_payload(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `_payload` with the given fields as strings, or null unless the value is one complete UTF-8 JSON object.

    The JSON parser ignores trailing content after the first value. To detect it, the value is wrapped
    in an array whose second and final element must be a sentinel.
    """
    wrapped = F.concat(
        F.lit("["),
        F.try_validate_utf8("record_value"),
        F.lit(f',{{"{_END_SENTINEL}":"1"}}]'),
    )
    fields_ddl = ", ".join(
        f"{identifier(name)} string" for name in (*field_names, _END_SENTINEL)
    )
    items = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    # The generator blocks predicate pushdown, which would re-parse the JSON for every filter term.
    parsed = records.withColumn("_items", F.explode(F.array(items)))
    is_complete = (F.size("_items") == 2) & F.get("_items", 1)[
        _END_SENTINEL
    ].isNotNull()
    return parsed.withColumn("_payload", F.when(is_complete, F.get("_items", 0))).drop(
        "_items"
    )


def _convert(raw_value: Column, type_name: str) -> Column:
    if type_name == "timestamp_ntz":
        return from_epoch_millis(parse_as(raw_value, "bigint"))
    if type_name == "double":
        return F.when(
            raw_value.rlike(_JSON_NUMBER_PATTERN), raw_value.try_cast("double")
        )
    return parse_as(raw_value, type_name)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range, redeliveries and gaps (which suggest data loss) for each topic and partition.

    Offsets are packed into 64-bit bitmaps first, so only the bitmaps are shuffled and sorted.
    """
    group_keys = ["topic", "partition_no"]
    indexed = records.withColumn("word", F.shiftright("offset_no", 6))
    bitmaps = indexed.groupBy(*group_keys, "word").agg(
        F.count("*").alias("deliveries"),
        F.expr("reverse(bin(bit_or(shiftleft(1L, int(offset_no & 63))))) AS seen"),
    )
    bitmap_stats = bitmaps.withColumns(
        {
            "first": F.expr("word * 64 + (instr(seen, '1') - 1)"),
            "last": F.expr("word * 64 + (length(seen) - 1)"),
            "inner_gaps": F.expr(
                "transform(regexp_extract_all(seen, '1(0+)'), run -> bigint(length(run)))"
            ),
        }
    )
    with_previous = SlicedWindow.sampled(indexed, group_keys, ["word"]).neighbours(
        bitmap_stats, ["last"]
    )
    gaps = F.expr(
        "array_remove(array_append(inner_gaps, coalesce(first - 1 - previous.last, 0)), 0L)"
    )
    totals = (
        with_previous.withColumn("gaps", gaps)
        .groupBy(*group_keys)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.expr("sum(length(replace(seen, '0'))) AS record_count"),
            F.sum("deliveries").alias("deliveries"),
            F.expr("sum(size(gaps)) AS gap_count"),
            F.expr("coalesce(max(array_max(gaps)), 0) AS longest_gap"),
        )
    )
    return totals.selectExpr(
        *group_keys,
        "first_offset",
        "last_offset",
        "record_count",
        "deliveries - record_count AS redelivered",
        "last_offset - first_offset - (record_count - 1) AS missing_offsets",
        "gap_count",
        "longest_gap",
    )
