"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "ka": ("ka", "ri", "mo", "tu", "sen", "la", "po", "ni", "va"),
    "zo": ("zö", "schu", "grä", "bel", "dorf", "eck", "wü", "ung", "pf"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "1234 5678 ?!",
    "  leading,   inner and trailing spaces  ",
    "it's\n\n they'LL 'tis x'd_y \x00 nul",
    "ÄÖÜ İstanbul ǅ é no break   wide　  \nend\x1f \x85 ",
    "日本語のテキスト 😀🧪 \U00020000\U0010ffff",
    "<|endoftext|> <s> </s> <unk> <0x41>",
)


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate random words of one to four syllables, so that some are common and most are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """Build a DataFrame from ``texts``, with sequential ids from 0 unless ``doc_id`` is given."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with intermediate or output columns."""
    return df.withColumns(
        {name: lit("extra") for name in ("annotation", "id", "count", "a.b", *names)}
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
