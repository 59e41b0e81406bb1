"""Pipeline that runs raw documents through four sequential filters and encodes them as SentencePiece ids.

Each stage takes the session, the previous stage's output and the corpus directory. Filters preserve all input
columns, regardless of their names. The first stage drops null, empty and letterless texts, and the third drops
duplicate rows. Long texts are not truncated, and empty input yields empty output. Ties between languages or benchmark
items do not affect filtering, and near-duplicate removal keeps the smallest id. A stage with no training labels or
benchmark items passes through the documents it cannot evaluate.
"""

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from alertctl import build_session
from alertctl.llm.columns import sanitize_text
from alertctl.llm.decontamination import find_leaks
from alertctl.llm.language import fit_language_models, identify_language
from alertctl.llm.queries import (
    grade_with_labels,
    encode_sentencepiece,
    read_corpus_table,
)
from alertctl.llm.simhash import drop_near_duplicates
from alertctl.scratch import materialize_as_table

_log = logging.getLogger(__name__)


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the full row in ``original`` so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language models trained on the labelled documents."""
    models = fit_language_models(docs)
    if not models.languages:
        _log.warning(
            "No document has a language to learn from, so all that have a letter are kept."
        )
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    return (
        identify_language(_wrap_original_row(docs), models)
        .filter(~col("rejected"))
        .select("original.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic, using the labelled documents as training data."""
    graded = grade_with_labels(
        _wrap_original_row(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return graded.filter("keep").select("original.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item."""
    checked_docs = find_leaks(
        _wrap_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return checked_docs.filter(size("leaks") == 0).select("original.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that it round-trips."""
    return encode_sentencepiece(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Filter and encode a corpus."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
