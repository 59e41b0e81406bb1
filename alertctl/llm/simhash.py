"""SimHash near-duplicate grouping (Charikar, 2002) using exact, tiled fingerprint comparison.

Distinct fingerprints are grouped into tiles by popcount. The popcounts of two fingerprints within the Hamming
radius differ by at most that radius, so all other tile pairs are pruned. The remaining pairs are compared
exhaustively with XOR and popcount, and each pair's edges are reduced locally to a spanning forest.

The comparison is quadratic, so tiles are split into buckets of bounded expected size. If the 64 bits are split into
``radius + k`` bands, near-duplicates match in at least ``k`` of them; a bucket is keyed by a combination of ``k``
bands and their value. ``k`` is the smallest number that keeps buckets small: 0, a single bucket, for a small corpus.
Values with few fingerprints share a bucket. Neither tiling nor bucketing affects the result.
"""

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from alertctl.llm.columns import unique_column_name
from alertctl.llm.tasks import annotate_texts
from alertctl.operators.components import connected_components
from alertctl.operators.ranking import top_per_key
from alertctl.operators.skew import lookup_join, get_shuffle_partitions
from alertctl.scratch import materialize_as_table

SEED = 42

_COMPARISON_BATCH_ROWS = 32

# In smaller buckets, the overhead of handling tile pairs would exceed the cost of comparing them.
_TARGET_BUCKET_ROWS = 1 << 13


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def compute_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 4096,
    shelf_rows: int = 1 << 19,
) -> DataFrame:
    """Return one row per document with its id, its ``fingerprint`` as 16 hex digits, and ``component_id``.

    Fingerprints within Hamming distance ``radius`` share an edge, and ``component_id`` is the smallest id in
    the document's connected component. Identical fingerprints are deduplicated before comparison.

    Null and empty texts have fingerprint zero, which is matched like any other. Texts are never truncated.
    Duplicate rows are preserved. A row with a null id is grouped, but never determines ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "Shingles need at least one word, and the radius must be from 0 to 63 bits."
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    fingerprints_df = materialize_as_table(
        annotate_texts(
            texts_df, "text", pa.schema({"bits": pa.int64()}), compute_fingerprints
        ).drop("text")
    )
    distinct_df = materialize_as_table(
        fingerprints_df.groupBy("bits").agg(F.min("id").alias("id"))
    )

    n_fingerprints = distinct_df.count()
    buckets_per_mask = 1 + n_fingerprints // min(shelf_rows, _TARGET_BUCKET_ROWS)
    tiles_df = _build_tiles(
        distinct_df,
        _build_bucket_masks(n_fingerprints, radius, shelf_rows),
        buckets_per_mask,
        tile_rows,
    )
    components_df = connected_components(
        _build_similarity_edges(tiles_df, radius), "a", "b"
    ).toDF("bits", "component")
    membership_df = materialize_as_table(
        distinct_df.join(components_df, "bits", "left").withColumn(
            "component", coalesce("component", "bits")
        )
    )
    min_ids_df = materialize_as_table(
        membership_df.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    component_ids_df = materialize_as_table(
        lookup_join(membership_df, min_ids_df, ["component"]).select(
            "bits", "component_id"
        )
    )
    hex_fingerprint = lower(lpad(F.hex("bits"), 16, "0"))
    return lookup_join(fingerprints_df, component_ids_df, ["bits"]).select(
        col("id").alias(id_column), hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``compute_simhash_groups`` group, with all columns: the row with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text.
    """
    key_column = unique_column_name(docs, "_key")
    # Match the key's materialized type exactly; otherwise the join would cast it and shuffle the texts again.
    key_type = (
        f"struct<missing:boolean,id:{docs.select(id_column).dtypes[0][1]},hash:bigint>"
    )
    keyed_df = docs.withColumn(
        key_column,
        struct(isnull(id_column), id_column, xxhash64(text_column)).cast(key_type),
    )
    groups_df = compute_simhash_groups(
        keyed_df, shingle_words, radius, key_column, text_column
    )
    canonical_keys_df = groups_df.filter(col(key_column) == col("component_id")).select(
        key_column
    )
    rank_column = unique_column_name(keyed_df, "_place")
    return (
        top_per_key(keyed_df, [key_column], [key_column], 1, rank_column)
        .join(canonical_keys_df, key_column, "left_semi")
        .drop(key_column, rank_column)
    )


def _build_bucket_masks(n_fingerprints: int, radius: int, shelf_rows: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one."""
    for n_matching_bands in count():
        n_bands = max(1, radius + n_matching_bands)
        if n_fingerprints <= shelf_rows << (64 * n_matching_bands // n_bands):
            break
    band_combinations = combinations(range(n_bands), n_matching_bands)
    masks = [
        sum(1 << bit for bit in range(64) if bit % n_bands in bands)
        for bands in band_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    distinct_df: DataFrame, masks: list[int], buckets_per_mask: int, tile_rows: int
) -> DataFrame:
    """Collect ``members`` by bucket (``shelf``), popcount (``ones``) and ``tile``; larger groups get more tiles."""
    local_bucket_ids = (
        pmod(xxhash64(col("bits").bitwiseAND(mask)), buckets_per_mask) for mask in masks
    )
    bucket_ids = array(
        [
            local_id + mask_index * buckets_per_mask
            for mask_index, local_id in enumerate(local_bucket_ids)
        ]
    )
    bucketed_df = distinct_df.select(
        "bits", bit_count("bits").alias("ones"), explode(bucket_ids).alias("shelf")
    )
    tile_counts_df = bucketed_df.groupBy("shelf", "ones").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    joined_df = lookup_join(
        bucketed_df, materialize_as_table(tile_counts_df), ["shelf", "ones"]
    )
    tile = pmod(xxhash64("bits"), "tiles").alias("tile")
    return materialize_as_table(
        joined_df.groupBy("shelf", "ones", tile).agg(
            collect_list("bits").alias("members")
        )
    )


def _build_similarity_edges(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within ``radius``."""
    left_keys = ["shelf", "ones", "tile"]
    right_keys = ["shelf", "other_ones", "other_tile"]
    right_df = tiles_df.toDF(*right_keys, "other_members")
    candidate_popcounts = explode(sequence("ones", col("ones") + radius)).alias(
        "other_ones"
    )
    pairs_df = tiles_df.select(*left_keys, candidate_popcounts).join(
        right_df.select(*right_keys), ["shelf", "other_ones"]
    )
    pairs_df = pairs_df.filter(
        (col("ones") < col("other_ones")) | (col("tile") <= col("other_tile"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                src, dst = find_tile_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(src):
                    yield pa.record_batch({"a": src, "b": dst})

    # Comparison costs far more than the data size suggests, so fix the partition count instead of leaving it to AQE.
    n_partitions = get_shuffle_partitions(tiles_df.sparkSession)
    pair_members_df = (
        pairs_df.join(tiles_df, left_keys)
        .repartition(n_partitions, *right_keys)
        .join(right_df, right_keys)
    )
    return pair_members_df.select("members", "other_members").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def find_tile_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of edges that span all matches between two tiles, with at most one edge per fingerprint."""
    members = np.concatenate([right, left])
    roots = np.arange(len(members))
    left_bits = left.view(np.uint64)[:, None]
    right_bits = right.view(np.uint64)
    for start in range(0, len(left), _COMPARISON_BATCH_ROWS):
        distances = np.bitwise_count(
            left_bits[start : start + _COMPARISON_BATCH_ROWS] ^ right_bits
        )
        # Exclude self-matches: as a uint8, distance zero wraps around to 255, which is outside any radius.
        distances -= 1
        for row in np.flatnonzero(distances.min(axis=1) < radius):
            matched_roots = np.unique(roots[: len(right)][distances[row] < radius])
            if len(matched_roots) > 1:
                roots[np.isin(roots, matched_roots)] = matched_roots[0]
            roots[len(right) + start + row] = matched_roots[0]
    is_non_root = members != members[roots]
    return members[is_non_root], members[roots[is_non_root]]
