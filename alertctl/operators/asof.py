"""As-of joins: look up the version of a record that was valid at a point in time.

Both variants take ``probes`` with the key columns and the timestamp ``at``, and ``history`` with the key
columns and the timestamp ``since``. They return every probe with an added struct column, ``name``, holding the
non-key columns of the history row with the latest ``since`` at or before ``at``, or null if there is none.
Timestamp ties are broken by the highest ``precedence``. Null keys and null timestamps never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, xxhash64

from alertctl.operators.columns import all_not_null, union_by_name
from alertctl.operators.preceding import with_preceding_aggregates


def _versions(
    history: DataFrame, keys: Sequence[str], since: str, precedence: Column
) -> DataFrame:
    value_cols = [name for name in history.columns if name not in keys]
    return history.filter(all_not_null(*keys, since)).select(
        *keys,
        col(since).alias("_at"),
        precedence.alias("_precedence"),
        struct(*value_cols).alias("_version")
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    precedence: Column,
    name: str,
) -> DataFrame:
    """As-of join two large DataFrames by unioning them into one timeline, which avoids join fan-out."""
    versions = _versions(history, keys, since, precedence).withColumn(
        "_is_probe", lit(False)
    )
    tagged_probes = probes.withColumns(
        {"_at": col(at), "_is_probe": lit(True), "_tie": xxhash64(*probes.columns)}
    )
    timeline = with_preceding_aggregates(
        union_by_name([tagged_probes, versions]),
        keys,
        ["_at", "_is_probe", "_precedence", "_tie"],
        latest={name: col("_version")},
    )
    return timeline.filter("_is_probe").select(*probes.columns, name)


def as_of_lookup(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    precedence: Column,
    name: str,
) -> DataFrame:
    """As-of join ``probes`` known to be small, such as a sample, broadcasting them to avoid shuffling ``history``."""
    probe_cols = [*keys, at]
    matched_versions = (
        _versions(history, keys, since, precedence)
        .join(broadcast(probes.select(*probe_cols)), list(keys))
        .filter(col("_at") <= col(at))
        .groupBy(*probe_cols)
        .agg(max_by("_version", struct("_at", "_precedence")).alias(name))
    )
    return probes.join(broadcast(matched_versions), probe_cols, "left").select(
        *probes.columns, name
    )
