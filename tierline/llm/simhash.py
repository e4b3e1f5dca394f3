"""Near-duplicate grouping with SimHash fingerprints, using the anchor points of a covering code as join keys.

The anchors are the 64-bit words whose set-bit positions XOR to zero: a Hamming code with covering radius one.
That XOR is a word's syndrome, and flipping the bit at that position gives the word's home anchor. Two
fingerprints within Hamming distance d can be joined on either one's home anchor, which is within d + 1 of the other
(Afrati et al., "Fuzzy joins using MapReduce", ICDE 2012).

At most 64 fingerprints share a home anchor, so no input can produce a hot key, and the work is linear in the number
of distinct fingerprints. The trade-off is replication: about 340 rows of 16 bytes per fingerprint at distance 2.
"""

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.batches import limit_arrow_batch_size
from tierline.llm.documents import (
    KEY,
    semi_join_keys,
    key_columns,
    deduplicate_by_key,
    text_or_empty,
    anti_join_keys,
)
from tierline.operators.components import connected_components
from tierline.operators.joins import join_salted
from tierline.session import materialize, get_shuffle_parallelism

MAX_DISTANCE = 3

_BITS = 64
_COVERING_RADIUS = 1
_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**14


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle, and a text with no words hashes to zero.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.uint32)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @F.arrow_udf("long")
    def simhash_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content.as_py() or b"") for content in contents],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, residents_per_task: int = 500_000
) -> DataFrame:
    """Return one (`visitor`, `resident`) row per pair of distinct fingerprints within Hamming distance `max_distance`.

    Counts the fingerprints first, then repartitions so each task holds at most about `residents_per_task` in memory.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {MAX_DISTANCE}, not {max_distance}."
        )
    spark = fingerprints.sparkSession
    # Fix the partition count, because AQE would size partitions by the rows before replication.
    num_partitions = max(
        get_shuffle_parallelism(spark),
        math.ceil(fingerprints.count() / residents_per_task),
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    with_anchors = distinct.withColumn(
        "syndrome", _syndrome(F.col("fingerprint"))
    ).withColumn(
        "home",
        F.expr("if(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    # A pair would match on both of its home anchors. Keeping only the greater one halves the shuffle.
    probe_side = (
        with_anchors.join(
            F.broadcast(_generate_flip_masks(spark, _COVERING_RADIUS + max_distance)),
            "syndrome",
        )
        .where("(fingerprint ^ flips) >= home")
        .selectExpr("fingerprint AS visitor", "flips")
    )
    build_side = with_anchors.selectExpr(
        "fingerprint AS resident", "home AS anchor"
    ).repartition(num_partitions, "anchor")
    # No anchor is a hot key, so each build-side partition fits in a hash table. This avoids sorting the probe side.
    probe_anchor = F.expr("visitor ^ flips")
    candidate_pairs = probe_side.repartition(num_partitions, probe_anchor).join(
        build_side.hint("shuffle_hash"), probe_anchor == F.col("anchor")
    )
    same_home_anchor = F.expr("bit_count(flips) <= 1 AND flips <> 1")
    return (
        candidate_pairs.where(F.expr("bit_count(visitor ^ resident)") <= max_distance)
        .where(~same_home_anchor | F.expr("visitor > resident"))
        .select("visitor", "resident")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicates, returning the `KEY` columns, `fingerprint`, `component_id` and `is_first` for each row.

    A group is a connected component of documents with fingerprints within `max_distance` bits. Null and empty texts
    have fingerprint zero and are grouped like any other. `component_id` is the group's smallest id, null only if
    all its ids are null. `is_first` marks the document with that id, with ties broken by the smallest text hash.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints = materialize(
            docs.select(
                *key_columns(),
                fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
            )
        )
    components = connected_components(
        find_similar_pairs(fingerprints, max_distance), "visitor", "resident"
    )
    members = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(
            F.min(F.struct(F.isnull("doc_id").alias("has_no_id"), *KEY)).alias("first")
        )
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    groups = join_salted(
        members.drop("first"), representatives, ["component"], "inner"
    ).drop("component")
    return join_salted(fingerprints, groups, ["fingerprint"], "inner").selectExpr(
        *KEY,
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document of each near-duplicate group, applying `deduplicate_by_key` if it has multiple rows."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.groupBy(*KEY, "is_first").count().where("NOT is_first OR count > 1")
    )
    unique_docs = anti_join_keys(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.where("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        deduplicate_by_key(semi_join_keys(docs, repeated_representatives))
    )


def _syndrome(word: Column) -> Column:
    """Compute the XOR of the set-bit positions. Each result bit is the parity of half the bits in `word`."""

    def syndrome_bit(bit_value: int) -> Column:
        parity_mask = np.uint64(
            sum(1 << position for position in range(_BITS) if position & bit_value)
        ).view(np.int64)
        return F.bit_count(word.bitwiseAND(int(parity_mask))) % 2 * bit_value

    return sum(syndrome_bit(2**n) for n in range((_BITS - 1).bit_length()))


def _generate_flip_masks(spark: SparkSession, max_set_bits: int) -> DataFrame:
    """Generate every mask `flips` with up to `max_set_bits` bits set, and its `syndrome` (679,121 rows at `MAX_DISTANCE`).

    XORing a word with a mask gives an anchor if and only if the two have the same syndrome.
    """
    masks = spark.range(1, numPartitions=1).selectExpr(
        "0L AS flips", "0 AS syndrome", "0 AS lowest"
    )
    for _ in range(max_set_bits):
        # Position `_BITS` is a sentinel for setting no additional bit.
        masks = masks.withColumn(
            "position", F.explode(F.sequence("lowest", F.lit(_BITS)))
        ).selectExpr(
            f"flips | if(position < {_BITS}, shiftleft(1L, position), 0L) AS flips",
            f"syndrome ^ (position % {_BITS}) AS syndrome",
            f"least(position + 1, {_BITS}) AS lowest",
        )
    return masks.drop("lowest")
