"""Queries that run each corpus operator on a full dataset with production parameters."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.decontamination import measure_contamination
from tierline.llm.documents import text_or_empty, word_count
from tierline.llm.encoding import tokenizer_file
from tierline.llm.mixing import allocate_copies, cyclic_weights
from tierline.llm.pii import PiiDetector
from tierline.llm.pii_candidates import KINDS
from tierline.llm.pii_examples import generate_synthetic_examples
from tierline.llm.quality_classifier import QualityModel
from tierline.llm.quality_rules import evaluate_quality
from tierline.llm.simhash import near_duplicate_groups
from tierline.llm.token_counts import UnigramVocabulary, count_tokens
from tierline.llm.token_store import TokenStore
from tierline.llm.warc import extract_pages, read_archives, write_archives
from tierline.session import materialize, get_checkpoint_dir
from tierline.sources.datasets import read_dataset

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a token store, read them back and summarize each document."""
    return round_trip_token_store(read_dataset(spark, data_dir, "documents"))


def round_trip_token_store(docs: DataFrame) -> DataFrame:
    """Round-trip `docs` through a new store in the checkpoint directory; return `doc_id`, `start`, `n_tokens`, `ids_crc32`."""
    store = TokenStore.write(
        docs,
        _unique_folder_path(docs.sparkSession, "tokens"),
        tokenizer_file("byte_bpe_50k.json"),
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
    worded AS (
        SELECT is_item, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts),
    lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE is_item AND len(words) > 0),
    windows AS (
        SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
               unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
        FROM worded JOIN lengths ON NOT is_item OR n = least(len(words), 10)),
    hits AS (
        SELECT d.id AS doc_id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
        FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY doc_id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM (FROM worded WHERE NOT is_item) LEFT JOIN found ON id = doc_id"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = measure_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most probable segmentation under a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    return count_tokens(read_dataset(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


ARCHIVED_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    originals AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           refers_to
    FROM originals"""


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC files, read them back and return each page's record metadata."""
    folder = _unique_folder_path(spark, "archives")
    write_archives(read_dataset(spark, data_dir, "pages"), folder)
    return extract_pages(read_archives(spark, folder)).drop("url", "html")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 5, 2 and 1."""
    docs = read_dataset(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    mix = allocate_copies(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    return mix.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; return counts and a digest of the `is_certain` spans, plus a list of all spans."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    detections = PiiDetector.fit(generate_synthetic_examples(spark)).find(docs)
    return detections.withColumn(
        "certain", F.expr("filter(spans, span -> span.is_certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('certain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained without the held-out labels."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    scored = QualityModel.fit(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split: the roughly 80% of labels that are not held out."""
    return read_dataset(spark, data_dir, "labels").where(~_is_held_out())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance up to 2)."""
    groups = near_duplicate_groups(read_dataset(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it matches its language closely enough."""
    return evaluate_quality(read_dataset(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
