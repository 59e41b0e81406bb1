import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from alertctl.llm.queries import near_duplicate_groups
from alertctl.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    compute_simhash_groups,
    find_tile_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {vertex: min(members) for vertex, members in components.items()}


def brute_force_clusters(texts, max_distance=4, shingle_size=4):
    fingerprints = {
        doc_id: reference_simhash(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    component_ids = find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(texts)
    ]


def generate_near_duplicate_chain(seed, num_texts):
    """Generate texts that each add one word to the previous one, so the first and last match only transitively."""
    return [
        f"{generate_text(seed, 150)} {generate_text(seed + 1, extra_words)}"
        for extra_words in range(num_texts)
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d e", "a a a a a a a b", generate_text(1, 3000)],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("same_tile", [False, True])
def test_tile_edges_form_spanning_forest_of_all_matching_pairs(same_tile):
    fingerprints = np.random.default_rng(3).permutation(1 << 14)[:400] - (1 << 62)
    left, right = (
        (fingerprints, fingerprints)
        if same_tile
        else (fingerprints[:150], fingerprints[150:])
    )
    all_edges = [
        (a, b)
        for a in left.tolist()
        for b in right.tolist()
        if (a ^ b).bit_count() <= 2
    ]
    src, dst = find_tile_edges(left, right, 2)
    assert 0 < len(src) <= len(left) + len(right)
    assert find_connected_components(
        fingerprints.tolist(), zip(src.tolist(), dst.tolist())
    ) == find_connected_components(fingerprints.tolist(), all_edges)


def test_corpus_groups_match_brute_force(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_data, "documents")
    }
    assert collect_sorted(
        near_duplicate_groups(spark, small_data)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("shelf_rows", [1 << 19, 16, 1])
def test_groups_are_unaffected_by_tiling_partitioning_and_hot_keys(
    strained_spark, shelf_rows
):
    texts = [
        *generate_near_duplicate_chain(1, 80),
        *EDGE_CASE_TEXTS,
        *generate_near_duplicate_chain(5, 40),
        *[generate_text(9, 30)] * 70,
        generate_text(2, 20_000),
    ]
    docs = with_conflicting_columns(
        documents(strained_spark, texts), "bits", "fingerprint", "component_id"
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert (
        collect_sorted(compute_simhash_groups(docs, tile_rows=4, shelf_rows=shelf_rows))
        == expected
    )
    assert any(
        (int(simhash_hex, 16) ^ int(expected[component_id][1], 16)).bit_count() > 4
        for _, simhash_hex, component_id in expected
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(strained_spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (7, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_d),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        strained_spark.createDataFrame(rows, "doc_id bigint, text string"), "_key"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    plan_above_scan, _ = get_physical_plan(deduplicated_df).split("Scan ExistingRDD")
    assert plan_above_scan.count("Exchange") == 1
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=str) == sorted(
        [(3, text_a.upper()), (5, text_b), (5, text_d), (None, text_c), (8, None)],
        key=str,
    )


def test_duplicate_rows_and_null_ids_are_grouped(spark):
    groups_df = compute_simhash_groups(
        documents(spark, ["a b", "a b", "A  b", "c"], doc_id=[4, 4, None, 6])
    )
    assert [(row.doc_id, row.component_id) for row in collect_sorted(groups_df)] == [
        (4, 4),
        (4, 4),
        (6, 6),
        (None, 4),
    ]


def test_empty_input_returns_no_groups(spark):
    assert compute_simhash_groups(documents(spark, [])).collect() == []
