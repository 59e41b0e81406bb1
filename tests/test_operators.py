"""Compare each operator with a brute-force reference, in a default session and one that splits hot keys."""

import math
import random
import re
import statistics
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    greatest,
    lit,
    log2,
    spark_partition_id,
    when,
    xxhash64,
)

from alertctl.operators.asof import as_of_join, as_of_lookup
from alertctl.operators.clipping import sigma_clip
from alertctl.operators.columns import union_by_name
from alertctl.operators.components import connected_components
from alertctl.operators.percentiles import exact_percentiles
from alertctl.operators.preceding import cut_points, with_preceding_aggregates
from alertctl.operators.quantile_sketch import build_quantile_sketch
from alertctl.operators.ranges import events_in_range
from alertctl.operators.runs import build_validity_periods
from alertctl.operators.sampling import draw, sampling_hash, summarize_strata
from alertctl.operators.skew import HOT_ROWS_SETTING, lookup_join, salted_join
from alertctl.period import DEFAULT_RUN
from alertctl.plans.warehouse.population import population
from alertctl.sources.snapshots import SnapshotTables
from tests.brute_force import clipped, find_connected_components
from tests.plans import get_explain_output, compute_max_task_share
from tests.sessions import create_isolated_session


def generate_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate (key, tick, id) rows where about half share one hot key and a sixth have a null key."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, "warm", f"cold{rng.randrange(40)}"]),
            rng.randrange(60),
            row_id,
        )
        for row_id in range(count)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key string, tick bigint, id bigint")


@pytest.fixture
def wide_spark(spark):
    settings = {
        HOT_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_isolated_session(spark, settings)


def test_preceding_totals_and_latest_values(any_spark):
    rows = generate_skewed_rows(900, seed=1)
    totals, latest, expected = Counter(), {}, {}
    for key, tick, row_id in sorted(rows, key=lambda row: row[1:]):
        expected[row_id] = (totals[key], latest.get(key))
        totals[key] += tick
        if row_id % 97 == 0:
            latest[key] = row_id
    sparse_id = when(col("id") % 97 == 0, col("id"))
    result = with_preceding_aggregates(
        make_df(any_spark, rows),
        ["key"],
        ["tick", "id"],
        {"total": col("tick")},
        {"last": sparse_id},
    )
    assert sorted(
        (row.id, (row.total, row.last)) for row in result.collect()
    ) == sorted(expected.items())


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(wide_spark):
    df = wide_spark.range(40_000).withColumns({"key": lit("hot"), "tick": lit(0)})
    numbered_df = with_preceding_aggregates(
        df, ["key"], ["tick", "id"], totals={"before": lit(1)}
    )
    assert numbered_df.filter("before = id").count() == 40_000
    assert compute_max_task_share(numbered_df) < 0.15


def test_full_rows_are_scanned_once_and_sketch_scans_only_key_columns(
    spark, monkeypatch
):
    def get_scanned_columns(df) -> list[list[str]]:
        return sorted(
            re.findall(r"(\w+):", fields)
            for fields in re.findall("ReadSchema: (.*)", get_explain_output(df))
        )

    def cut_points_spy(*args):
        sketches.append(cut_points(*args))
        return sketches[-1]

    sketches = []
    input_df = make_df(spark, generate_skewed_rows(900, seed=1)).withColumn(
        "wide", lit("payload")
    )
    monkeypatch.setattr("alertctl.operators.preceding.cut_points", cut_points_spy)
    numbered_df = with_preceding_aggregates(
        input_df, ["key"], ["tick", "id"], totals={"before": lit(1)}
    )
    assert list(map(get_scanned_columns, sketches)) == [[["tick", "id", "_key"]]]
    assert get_scanned_columns(numbered_df) == [
        ["key", "tick", "id", "_key"],
        ["key", "tick", "id", "wide", "_key"],
    ]


@pytest.mark.parametrize(("tasks", "step"), [(1, 1), (1, 50), (4, 20)])
def test_merged_sketch_rank_error_is_within_one_step_per_task(spark, tasks, step):
    rows = [
        (key or "", tick, row_id)
        for key, tick, row_id in generate_skewed_rows(6000, seed=11)
    ]
    first, second = (
        build_quantile_sketch(make_df(spark, part).repartition(tasks), step)
        for part in (rows[:1000], rows[1000:])
    )
    points = sorted(map(tuple, first.union(second).collect()))
    errors = [
        abs(step * bisect_left(points, row) - rank)
        for rank, row in enumerate(sorted(rows))
    ]
    assert max(errors) <= 2 * tasks * (step - 1)


def test_cut_points_split_hot_key_evenly_despite_skewed_timestamps(wide_spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    tick = floor(log2(col("id") + 1))
    df = wide_spark.range(0, 120_000, numPartitions=4).withColumns(
        {"key": key, "tick": tick}
    )
    [(hot_key, boundaries)] = cut_points(df, "key", ["tick", "id"]).collect()
    sizes = [(upper.id - lower.id) / 3 for lower, upper in pairwise(boundaries)]
    assert hot_key == -1 and len(boundaries) > 40 and max(sizes) < 1.25 * min(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    facts = make_df(strained_spark, generate_skewed_rows(600, seed=2))
    lookup = strained_spark.createDataFrame(
        [("hot", 1), ("cold3", 2), (None, 3), ("unused", 4)], "key string, x int"
    )
    salted = lookup_join(facts, lookup, ["key"], how)
    assert Counter(salted.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


def test_salting_distributes_hot_key_across_tasks(wide_spark):
    facts = wide_spark.range(30_000).withColumn("key", greatest(col("id"), lit(10_000)))
    assert (
        compute_max_task_share(
            lookup_join(facts, facts.groupBy("key").count(), ["key"])
        )
        < 0.15
    )


def test_salts_all_hot_keys_and_no_others(wide_spark):
    facts = wide_spark.range(40_000).withColumn(
        "key", col("id") % when(col("id") < 30_000, 10).otherwise(40)
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    salted_keys = (
        joined.groupBy("key")
        .agg(count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
    )
    assert sorted(row.key for row in salted_keys.collect()) == list(range(10))


@pytest.mark.parametrize("hot", ["clnt_no", "ar_id"])
def test_population_distributes_hot_client_and_account_keys(
    wide_spark, empty_data, hot
):
    empty = SnapshotTables.read(wide_spark, empty_data)
    id_columns = {
        "clnt_no": col("id"),
        "ar_id": col("id"),
        hot: greatest("id", lit(10_000)),
    }
    keys = {
        **id_columns,
        "ar_id": id_columns["ar_id"].cast("string"),
        "snap_dt": lit(DEFAULT_RUN.week_end),
    }
    links = wide_spark.range(30_000).withColumns(keys).drop("id")
    snapshots = empty._replace(
        relations=union_by_name([empty.relations, links]),
        accounts=union_by_name([empty.accounts, links.drop("clnt_no")]),
    )
    assert compute_max_task_share(population(snapshots, DEFAULT_RUN)) < 0.15


@pytest.mark.parametrize("join", [as_of_join, as_of_lookup])
def test_as_of(any_spark, join):
    probes = [*generate_skewed_rows(300, seed=3), ("hot", None, -1)]
    history = [*generate_skewed_rows(120, seed=4), ("hot", None, -1)]

    def get_version_as_of(key, tick):
        versions = [
            row[1:]
            for row in history
            if None not in (key, tick, row[1]) and row[0] == key and row[1] <= tick
        ]
        return max(versions, default=None)

    result = join(
        make_df(any_spark, probes),
        make_df(any_spark, history),
        ["key"],
        "tick",
        "tick",
        col("id"),
        "version",
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, get_version_as_of(*row[:2])) for row in probes
    )


def test_events_in_range(any_spark):
    ranges = generate_skewed_rows(200, seed=5)
    events = generate_skewed_rows(300, seed=6)

    def compute_expected(key, start, range_id):
        key_events = [
            (tick - start, event_id)
            for event_key, tick, event_id in events
            if key and event_key == key
        ]
        in_range = sorted(event for event in key_events if 0 <= event[0] <= 7)
        return (
            range_id,
            len(in_range),
            *(in_range[0][::-1] if in_range else (None, None)),
        )

    result = events_in_range(
        make_df(any_spark, ranges), make_df(any_spark, events), ["key"], 7
    )
    assert sorted(map(tuple, result.collect())) == [
        compute_expected(*row) for row in ranges
    ]


def test_validity_periods(any_spark):
    rng = random.Random(7)
    logs = {
        "a": list(enumerate(rng.choices([1, 1, 1, 2, None], k=400))),
        "b": [(0, None)],
    }
    expected = []
    for key, log in logs.items():
        runs = [
            (state, [tick for tick, _ in run])
            for state, run in groupby(log, key=lambda event: event[1])
        ]
        for (state, ticks), (_, next_ticks) in pairwise([*runs, (None, [None])]):
            expected.append((key, ticks[0], next_ticks[0], state, len(ticks)))
    events = make_df(
        any_spark, [(key, *event) for key, log in logs.items() for event in log]
    )
    assert (
        sorted(
            map(
                tuple, build_validity_periods(events, ["key"], "tick", ["id"]).collect()
            )
        )
        == expected
    )


def generate_long_tailed_groups() -> dict:
    rng = random.Random(8)
    return {
        "tail": [int(rng.lognormvariate(5, 2.5)) - 40 for _ in range(1500)]
        + [-(10**11), 3 * 10**11],
        "on the border": [0] * 9 + [10],
        "over the border": [0] * 10 + [10],
        "equal": [5] * 7,
        None: [4095, 4096],
        "single": [-1],
    }


def make_groups_df(spark, groups: dict):
    rows = [(key, value, 0) for key, group in groups.items() for value in group]
    return make_df(spark, [*rows, ("equal", None, 0), ("no values", None, 0)])


def test_exact_percentiles(any_spark):
    groups = generate_long_tailed_groups()
    result = exact_percentiles(
        make_groups_df(any_spark, groups), ["key"], "tick", [1, 50, 99]
    ).collect()
    assert {row.key: row[1:] for row in result} == {
        key: (
            len(group),
            min(group),
            max(group),
            *[sorted(group)[-(-p * len(group) // 100) - 1] for p in (1, 50, 99)],
        )
        for key, group in groups.items()
    }


@pytest.mark.parametrize("cell_bits", [13, 3])
def test_sigma_clipping_is_exact_regardless_of_bin_size(spark, cell_bits):
    groups = generate_long_tailed_groups()
    result = sigma_clip(
        make_groups_df(spark, groups), "key", "tick", cell_bits=cell_bits
    ).collect()
    assert len(result) == len(groups)
    for row in result:
        assert row[1:] == pytest.approx(clipped(groups[row.key]), rel=1e-12)


def test_connected_components_on_chain_star_and_random_edges(any_spark):
    rng = random.Random(9)
    edges = [(n, n + 1) for n in range(150)] + [(-1, -n) for n in range(2, 150)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    graph = any_spark.createDataFrame(
        [*edges, *edges[:20], (5000, 5000), (5001, None)], "x bigint, y bigint"
    )
    members = defaultdict(list)
    for vertex, component in connected_components(graph, "x", "y").collect():
        members[component].append(vertex)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_hub_vertex_is_salted_in_contraction_and_labelling_joins(spark, monkeypatch):
    salted_columns = []

    def salted_join_spy(facts, lookup, join_keys, hot_keys, how="inner"):
        salted_columns.extend(join_keys * len(hot_keys))
        return salted_join(facts, lookup, join_keys, hot_keys, how)

    monkeypatch.setattr("alertctl.operators.components.salted_join", salted_join_spy)
    min_hash_vertex = spark.range(-20_000, 0).orderBy(xxhash64("id", lit(0))).first().id
    dst_vertex = when(col("id") < 900, min_hash_vertex).otherwise(col("id") + 1)
    settings = {
        HOT_ROWS_SETTING: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    hub_and_chain = (
        create_isolated_session(spark, settings)
        .range(1200)
        .withColumn("other", dst_vertex)
        .repartition(8)
    )
    sizes = (
        connected_components(hub_and_chain, "id", "other").groupBy("component").count()
    )
    assert sorted(row["count"] for row in sizes.collect()) == [301, 901]
    assert set(salted_columns) == {"b", "leader"}


def test_long_chain_across_partitions_contracts_to_one_component(spark, monkeypatch):
    monkeypatch.setattr("alertctl.operators.components._EDGES_IN_MEMORY", 100)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    chain = (
        create_isolated_session(spark, settings)
        .range(200_000)
        .withColumn("next", col("id") + 1)
        .repartition(8)
    )
    result = connected_components(chain, "id", "next")
    assert result.agg(F.count("*"), count_distinct("component")).first() == (200_001, 1)


def test_sample_is_independent_of_partitioning_and_weights_sum_to_stratum_size(spark):
    df = make_df(spark, generate_skewed_rows(500, seed=10))
    hash_col = sampling_hash(42, col("id").cast("string"))
    sample = draw(df.coalesce(1), "key", 10, hash_col).collect()
    assert set(sample) == set(draw(df.repartition(50), "key", 10, hash_col).collect())
    sample_sizes = Counter(row.key for row in sample)
    for stratum in summarize_strata(df, "key", 10).collect():
        assert sample_sizes[stratum.key] == min(10, stratum.stratum_size)
        assert sample_sizes[stratum.key] * stratum.sampling_weight == pytest.approx(
            stratum.stratum_size
        )


def test_sampling_probability_is_uniform(spark):
    trials = spark.range(40 * 2000).select(
        (col("id") % 40).alias("row"), floor(col("id") / 40).alias("trial")
    )
    hash_col = sampling_hash(1, col("trial").cast("string"), col("row").cast("string"))
    selection_counts = [
        row["count"]
        for row in draw(trials, "trial", 10, hash_col).groupBy("row").count().collect()
    ]
    assert len(selection_counts) == 40
    assert statistics.pstdev(selection_counts) < 1.5 * math.sqrt(2000 * 0.25 * 0.75)


def test_rejects_sample_size_above_window_group_limit(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        draw(make_df(spark, []), "key", 5000, "id")
