"""Column helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, sha2, struct

from alertctl.operators.skew import lookup_join


def sanitize_text(col_name: str) -> Column:
    """Cast the column to string, replacing null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_digest(col_name: str) -> Column:
    """Return the text's SHA-256 ``digest``, the join key between per-text results and their source rows."""
    return sha2(sanitize_text(col_name), 256).alias("digest")


def with_text_result(
    df: DataFrame, text_col: str, results: DataFrame, output_col: str, like: DataFrame
) -> DataFrame:
    """Add ``output_col`` by left joining ``results``, which has a ``digest`` and a ``result`` for some distinct texts.

    Frequent texts, such as the empty string, are salted to avoid skew. ``like`` is a DataFrame with the same texts
    that is cheap to compute.
    """
    packed = df.select(struct("*").alias("row"), text_digest(text_col))
    packed = packed.withColumn("spread", F.hash(col("row").cast("string")))
    joined = lookup_join(
        packed,
        results,
        ["digest"],
        "left",
        like.select(text_digest(text_col)),
        salt_by=["spread"],
    )
    return joined.select("row.*", col("result").alias(output_col))
