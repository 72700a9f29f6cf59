"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most ``r`` bits only if their Hamming balls of half that radius share
a variant. Each distinct fingerprint therefore emits all variants in its ball, the variants are
shuffled, and fingerprints that collide on a variant are verified and linked.

A ball of radius 2 has 2,081 variants, so they are packed for the shuffle. Variants are bucketed by
their leading bits, and one row (a pack) represents all variants of a fingerprint with that prefix;
the bucket's task expands them. Prefix length grows with corpus size, and is extended further for
skewed buckets that many near-duplicates would otherwise overflow.
"""

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.columns import document_key, unique_column_name
from pacegrid.llm.tasks import limit_arrow_batch_size
from pacegrid.operators.components import union_roots, with_component_aggregates
from pacegrid.storage import materialize

FINGERPRINT_BITS = 64
SEED = 42

# Variants per bucket: the target for uniformly distributed fingerprints, and the upper limit.
TARGET_VARIANTS = 2**18
MAX_VARIANTS = 2**21

_SPLIT_BITS = 16
_PACKS_PER_TASK = 2_000_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    # ``bytes`` methods recognize only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [_hash_shingles(text or b"", shingle_words) for text in texts.to_pylist()]
    counts = np.fromiter(map(len, hashes), np.int64)
    bin_offsets = np.repeat(np.arange(len(hashes)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(hashes) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint as a bigint.

    A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of over half the space-joined shingles, duplicates included. A text shorter than a shingle
    is treated as one shingle; a null text, or one without words, has fingerprint 0.
    """
    simhash_udf = F.arrow_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )
    return simhash_udf(text.cast("binary"))


def _generate_flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all masks with up to ``max_flips`` bits set in ``[low, high)``, fewest bits first."""
    bits = [1 << position for position in range(low, high)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _remaining_flips(radius: int) -> Column:
    return radius - F.bit_count("flipped")


def _extend_prefixes(
    packs: DataFrame, old_bits: int, new_bits: int, radius: int
) -> DataFrame:
    """Split variant packs by extending their shared prefix from ``old_bits`` to ``new_bits``."""
    masks = (
        _generate_flip_masks(
            FINGERPRINT_BITS - new_bits, FINGERPRINT_BITS - old_bits, radius
        )
        .view(np.int64)
        .tolist()
    )
    sizes = F.lit(
        [_hamming_ball_size(new_bits - old_bits, flips) for flips in range(radius + 1)]
    )
    allowed_masks = F.slice(
        F.lit(masks).cast("array<bigint>"), 1, sizes[_remaining_flips(radius)]
    )
    flipped = F.col("flipped").bitwiseOR(F.col("mask"))
    return packs.select(
        "fingerprint", "flipped", F.explode(allowed_masks).alias("mask")
    ).select(
        F.lit(new_bits).alias("prefix_bits"),
        F.shiftrightunsigned(
            F.col("fingerprint").bitwiseXOR(flipped), FINGERPRINT_BITS - new_bits
        ).alias("prefix"),
        "fingerprint",
        flipped.alias("flipped"),
    )


def _build_variant_packs(
    fingerprints: DataFrame, radius: int, max_variants: int
) -> DataFrame:
    """Pack the Hamming balls of distinct fingerprints and bucket them by prefix.

    Each ``bucket`` holds a few prefixes of at most ``max_variants`` variants.
    """
    count = fingerprints.count()
    target_variants = min(TARGET_VARIANTS, max_variants)
    bits = math.ceil(
        math.log2(
            max(
                count * _hamming_ball_size(FINGERPRINT_BITS, radius) / target_variants,
                2,
            )
        )
    )
    repartitioned = fingerprints.repartition(
        1 + count * _hamming_ball_size(bits, radius) // _PACKS_PER_TASK
    )
    packs = _extend_prefixes(
        repartitioned.withColumn("flipped", F.lit(0).cast("bigint")), 0, bits, radius
    )
    packs = packs.withColumn("bucket", F.col("prefix"))
    finalized_packs = []
    while bits < FINGERPRINT_BITS:
        sizes = F.lit(
            [
                _hamming_ball_size(FINGERPRINT_BITS - bits, flips)
                for flips in range(radius + 1)
            ]
        )
        variant_counts = packs.groupBy("prefix").agg(
            F.sum(sizes[_remaining_flips(radius)]).alias("variants")
        )
        skewed_prefixes = materialize(
            variant_counts.filter(F.col("variants") > max_variants)
        )
        (skewed_variant_count,) = skewed_prefixes.agg(F.sum("variants")).first()
        if not skewed_variant_count:
            break
        finalized_packs.append(packs.join(skewed_prefixes, "prefix", "left_anti"))
        new_bits = min(bits + _SPLIT_BITS, FINGERPRINT_BITS)
        packs = _extend_prefixes(
            packs.join(skewed_prefixes, "prefix", "left_semi"), bits, new_bits, radius
        )
        # Most of the longer prefixes are rare, so hash them into shared buckets.
        bucket = F.pmod(
            F.xxhash64("prefix"),
            F.lit(math.ceil(skewed_variant_count / target_variants)),
        )
        packs, bits = packs.withColumn("bucket", bucket), new_bits
    return reduce(DataFrame.unionByName, finalized_packs, packs).drop("prefix")


def _find_bucket_edges(bucket: pa.Table, radius: int, max_distance: int) -> pa.Table:
    """Return a spanning forest of the fingerprints that collide on a variant in one bucket."""
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    flipped = bucket["flipped"].to_numpy().view(np.uint64)
    suffix_bits = FINGERPRINT_BITS - bucket["prefix_bits"][0].as_py()
    masks, flips_left = _generate_flip_masks(
        0, suffix_bits, radius
    ), radius - np.bitwise_count(flipped)
    by_size = np.argsort(flips_left, kind="stable")
    fingerprints, flipped, flips_left = (
        fingerprints[by_size],
        flipped[by_size],
        flips_left[by_size],
    )
    sizes = np.array(
        [_hamming_ball_size(suffix_bits, flips) for flips in range(radius + 1)]
    )
    variants = np.concatenate(
        [
            ((fingerprints ^ flipped)[flips_left == flips, None] ^ masks[:size]).ravel()
            for flips, size in enumerate(sizes)
        ]
    )
    order = np.argsort(variants)
    variants = variants[order]
    is_duplicate = variants[1:] == variants[:-1]
    has_collision = np.r_[is_duplicate, False] | np.r_[False, is_duplicate]
    pack_indices = np.searchsorted(
        np.cumsum(sizes[flips_left]), order[has_collision], side="right"
    )
    variants = variants[has_collision]

    # If two fingerprints are within range via a variant, both are within range of the fingerprint
    # nearest to it. Pairing each with only that one preserves the connected components and avoids
    # an all-pairs comparison.
    nearest_first = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[pack_indices]), variants)
    )
    pack_indices = pack_indices[nearest_first]
    _, group_starts, group_sizes = np.unique(
        variants, return_index=True, return_counts=True
    )
    pairs = np.unique_counts(
        np.repeat(pack_indices[group_starts], group_sizes) * len(fingerprints)
        + pack_indices
    ).values
    src, dst = np.divmod(pairs, len(fingerprints))
    within_distance = (
        np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
    )
    roots = union_roots(
        np.arange(len(fingerprints)), src[within_distance], dst[within_distance]
    )
    non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "a": fingerprints[non_root].view(np.int64),
            "b": fingerprints[roots[non_root]].view(np.int64),
        }
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Find edges ``(a, b)`` between ``fingerprint`` values at most ``max_distance`` bits apart.

    The edges give the same connected components as all such pairs, but their count stays linear.
    """
    radius = math.ceil(max_distance / 2)
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    buckets = _build_variant_packs(distinct, radius, max_variants).groupBy(
        "prefix_bits", "bucket"
    )
    return buckets.applyInArrow(
        lambda bucket: _find_bucket_edges(bucket, radius, max_distance),
        "a bigint, b bigint",
    )


def _with_canonical_key(
    docs: DataFrame,
    key: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, its component's minimum key."""
    limit_arrow_batch_size(docs.sparkSession)
    simhash = fingerprint(F.col(text_column), shingle_words)
    fingerprints = materialize(
        docs.select(key.alias("key"), simhash.alias("fingerprint"))
    )
    edges = find_fingerprint_edges(fingerprints, max_distance)
    return with_component_aggregates(
        fingerprints, "fingerprint", edges, F.min("key").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, its component's minimum id.

    Null texts and texts without words share fingerprint 0 and are matched like any other. Long
    texts are not truncated. Duplicate rows are preserved. Rows with a null id are matched, but null
    ids are ignored when choosing the component id. Other columns are ignored, and empty input gives
    an empty result.
    """
    components = _with_canonical_key(
        docs, F.col(id_column), text_column, shingle_words, max_distance
    )
    return components.select(
        F.col("key").alias(id_column),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls first), with ties broken by text hash. Exact
    duplicates of that row are also dropped.
    """
    doc_key = document_key(id_column, text_column)
    key_column = unique_column_name(docs, "key")
    components = _with_canonical_key(
        docs, doc_key, text_column, shingle_words, max_distance
    )
    key_counts = components.groupBy("key", "first").count()
    is_canonical = F.col("key") == F.col("first")
    has_duplicates = F.col("count") > 1
    duplicate_keys = materialize(
        key_counts.filter(~is_canonical | has_duplicates).select(
            F.col("key").alias(key_column)
        )
    )
    tied_keys = materialize(
        key_counts.filter(is_canonical & has_duplicates).select(
            F.col("key").alias(key_column)
        )
    )
    keyed_docs = docs.withColumn(key_column, doc_key)
    deduplicated_ties = keyed_docs.join(
        tied_keys, key_column, "left_semi"
    ).dropDuplicates([key_column])
    # The duplicate keys grow with the corpus, so never broadcast them. A shuffle hash join avoids
    # sorting the text.
    untied_docs = keyed_docs.join(
        duplicate_keys.hint("shuffle_hash"), key_column, "left_anti"
    )
    return untied_docs.unionByName(deduplicated_ties).drop(key_column)
