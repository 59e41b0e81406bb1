"""Exact-size stratified samples that do not depend on partitioning or input order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, least, lit, md5, try_divide

from alertctl.operators.ranking import top_per_key


def sampling_hash(seed: int, *id_cols: Column | str) -> Column:
    """Return a row's deterministic sampling key: the MD5 of ``seed`` and ``id_cols``, joined by ``|``.

    Any tool can recompute it, which lets an auditor check that a sample was not hand-picked.
    """
    return md5(concat_ws("|", lit(str(seed)), *id_cols))


def draw(
    df: DataFrame, stratum_col: str, sample_size: int, *order_by: Column | str
) -> DataFrame:
    """Select the first ``sample_size`` rows of each stratum, sorted by ``order_by`` and numbered in ``draw_no``.

    Strata with fewer rows are returned in full.
    """
    return top_per_key(df, [stratum_col], order_by, sample_size, "draw_no")


def summarize_strata(df: DataFrame, stratum_col: str, sample_size: int) -> DataFrame:
    """Return each stratum's size, and its sample size, selection probability and sampling weight under ``draw``."""
    stratum_sizes = df.groupBy(stratum_col).agg(count("*").alias("stratum_size"))
    sampled_count = least("stratum_size", lit(sample_size))
    return stratum_sizes.withColumns(
        {
            "sample_size": sampled_count,
            "selection_prob": sampled_count / col("stratum_size"),
            "sampling_weight": try_divide("stratum_size", sampled_count),
        }
    )
