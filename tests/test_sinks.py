from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, desc, isnotnull

from alertctl.operators.ranking import first_per_key
from alertctl.sinks.batches import BatchTable
from alertctl.sinks.delimited import export_csv, read_export
from alertctl.sinks.parquet import overwrite_date_partitions
from alertctl.sinks.store import ControlStore
from tests.builders import corrupt_files
from tests.comparison import assert_tables_equal


def ids(rows) -> list[int]:
    return sorted(row.id for row in rows.collect())


def test_empty_overwrite_clears_only_target_week(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    store.replace("table", date(2024, 10, 28), spark.range(0, 2))
    store.replace("table", date(2024, 11, 4), spark.range(5, 7))
    assert ids(store.replace("table", date(2024, 11, 4), spark.range(0))) == []
    assert ids(store.history("table")) == [0, 1]


def test_overwrite_date_partitions_clears_stale_partitions_in_range(spark, tmp_path):
    def write_partitions(id_by_day: dict, start_day: int, end_day: int):
        df = spark.createDataFrame(
            [(id_, date(2024, 1, day)) for day, id_ in id_by_day.items()],
            "id int, day date",
        )
        overwrite_date_partitions(
            df, str(tmp_path), "day", date(2024, 1, start_day), date(2024, 1, end_day)
        )

    write_partitions({1: 10, 2: 20, 3: 30}, 1, 3)
    write_partitions({3: 31, 4: 41, 5: 51}, 2, 4)
    assert ids(spark.read.parquet(str(tmp_path))) == [10, 31, 41]


def test_csv_export_round_trip(any_spark, tmp_path):
    texts = ["a,b", 'say "hi"', "two\nlines", "dos\r\nlines", "end\r", "back\\", '\\"']
    texts += [" padded ", "旅行 💰", "#1", "", None]
    timestamp = datetime(2024, 11, 3, 5, 30, 0, 123456, tzinfo=UTC)
    df = any_spark.createDataFrame(
        [(text, timestamp, timestamp.date(), Decimal("-0.10")) for text in texts]
        + [(None,) * 4],
        "text string, at timestamp, day date, money decimal(18,2)",
    )
    for _ in range(2):
        export_csv(df, str(tmp_path / "report"))
    assert_tables_equal(read_export(any_spark, str(tmp_path / "report"), df.schema), df)


def test_empty_csv_export_includes_header(spark, tmp_path):
    export_csv(spark.range(3).filter("id < 0"), str(tmp_path / "report"))
    assert {file.read_text() for file in tmp_path.glob("report/*.csv")} == {"id\n"}


def test_failed_promotion_preserves_current_and_backup_tables(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    store.promote(spark.range(1))
    assert not store.backup.exists()
    with pytest.raises(PySparkException, match="disk full"):
        store.promote(
            spark.range(8).filter(assert_true(col("id") < 7, "disk full").isNull())
        )
    assert (ids(store.current.read()), ids(store.backup.read())) == ([0], [0])
    store.promote(spark.range(2))
    assert (ids(store.current.read()), ids(store.backup.read())) == ([0, 1], [0])


def newest_values(rows):
    return first_per_key(rows, ["key"], [desc("batch")]).filter(isnotnull("value"))


def test_batch_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = (
        BatchTable(spark, str(tmp_path / "odd's [name]"), newest_values),
        {},
    )
    batches = [
        {"a": 1, None: 1},
        {"b": 2, "a": None},
        {},
        {"a": 4, None: 4},
        {"c": 5, None: None},
        {"c": 6, "b": None},
    ]
    for batch_index, changes in enumerate(batches):
        table.append(
            spark.createDataFrame(list(changes.items()), "key string, value int")
        )
        superseded_dirs = table.compact() if batch_index % 2 else []
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert Counter(table.read().collect()) == Counter(expected.items())
    expected_dirs = [
        *(f"batches/batch={n}" for n in range(1, 6)),
        "compacted/version=2",
        "compacted/version=1",
    ]
    assert (
        superseded_dirs
        == table.compact()
        == [f"{table.path}/{name}" for name in expected_dirs]
    )
    assert corrupt_files(
        file
        for directory in superseded_dirs
        for file in Path(directory).glob("*.parquet")
    )
    assert Counter(table.read().collect()) == Counter(expected.items())


def test_partial_batch_is_ignored_and_overwritten_on_retry(any_spark, tmp_path):
    def write_batch(batch_id, *days):
        table.store(
            any_spark.createDataFrame(
                [(day and date(2024, 1, day), batch_id) for day in days], schema
            ),
            batch_id,
        )

    schema = "day date, id int"
    table = BatchTable(any_spark, str(tmp_path), partition_by=["day"], schema=schema)
    with pytest.raises(FileNotFoundError):
        table.read()
    write_batch(0)
    table.compact()
    uncommitted_dir = tmp_path / "batches/batch=1/day=2024-01-09"
    uncommitted_dir.mkdir(parents=True)
    corrupt_files([uncommitted_dir / "part-0.parquet"])
    assert table.read().collect() == [] and not table.holds(1)
    write_batch(1, 1, None)
    table.compact()
    write_batch(2, 1, 2)
    assert table.read().columns == ["day", "id"] and ids(table.read()) == [1, 1, 2, 2]
    assert ids(table.read().filter(col("day") == date(2024, 1, 1))) == [1, 2]
