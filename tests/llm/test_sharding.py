import random
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id

from alertctl.llm.queries import document_shards
from alertctl.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_jump_hash_matches_reference_with_and_without_overflow_checks(any_spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = any_spark.createDataFrame([(key,) for key in [*keys, None]], "key bigint")
    actual = keys_df.select(
        [jump_hash(col("key"), num_shards) for num_shards in shard_counts]
    ).collect()
    assert actual == [
        *(
            tuple(reference_jump_hash(key, num_shards) for num_shards in shard_counts)
            for key in keys
        ),
        (None,) * 5,
    ]


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = find_rows_to_move(spark.range(30_000), 24, 30, key="id").collect()
    assert {row.grown_shard for row in moved_rows} == set(range(24, 30))
    assert len(moved_rows) == pytest.approx(30_000 * 6 / 30, rel=0.05)


def test_corpus_is_sharded_by_doc_id_without_python_udfs(spark, small_data):
    result_df = document_shards(spark, small_data)
    rows = collect_sorted(result_df)
    assert not uses_python_udf(result_df)
    assert_contiguous_slots(rows)
    for row, doc in zip(
        rows,
        sorted(
            read_parquet_rows(small_data, "documents"), key=lambda doc: doc["doc_id"]
        ),
        strict=True,
    ):
        text = doc["text"].encode()
        key = xxhash.xxh64_intdigest(str(doc["doc_id"]).encode(), 42)
        assert row[:4] == (doc["doc_id"], len(text) + 8, zlib.crc32(text), "key")
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(key, 24),
            reference_jump_hash(key, 25),
        )


def test_computes_sizes_and_checksums_for_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    with_conflicting_columns(documents(spark, texts), "size", "law").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (len(data) + 8, zlib.crc32(data))
        for data in ((text or "").encode() for text in texts)
    ]
    assert [
        (row.size, row.text_crc32)
        for row in collect_sorted(document_shards(spark, str(tmp_path)))
    ] == expected


def test_slots_are_independent_of_partitioning_and_session(spark, strained_spark):
    single_partition_df = spark.range(2000, numPartitions=1)
    multi_partition_df = strained_spark.range(2000, numPartitions=7)
    assert collect_sorted(
        assign_shards(single_partition_df, 5, "id", "id"), "id"
    ) == collect_sorted(assign_shards(multi_partition_df, 5, "id", "id"), "id")


def test_slot_assignment_for_hot_key_is_distributed_across_all_tasks(strained_spark):
    skewed_df = strained_spark.range(3000).withColumn("source", lit("hot"))
    rows = (
        assign_shards(skewed_df, 2, "source", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_contiguous_slots(rows)
    assert (
        len({row.shard for row in rows}) == 1 and len({row.task for row in rows}) == 3
    )


def test_write_shards_handles_null_ids_duplicate_ids_and_conflicting_columns(
    any_spark, tmp_path
):
    docs = with_conflicting_columns(
        documents(any_spark, list("abbcd"), doc_id=[1, 2, 2, None, None]),
        "shard",
        "_lane",
        "_SHARD",
    )
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    rows = any_spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_contiguous_slots(rows)
    assert sorted(row.text for row in rows) == list("abbcd")
    assert {(row["_lane"], row["_SHARD"]) for row in rows} == {("extra", "extra")}


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
