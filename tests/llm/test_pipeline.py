import pytest

import corpus_pipeline
from alertctl.llm.queries import read_corpus_table
from alertctl.scratch import materialize_as_table
from tests.llm.corpus import generate_text, with_conflicting_columns

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 400, "zo" if doc_id % 3 else "ka")
    for doc_id in range(120)
}
CLEAN_DOCS[120] = generate_text(120, 150_000)
BENCHMARK_ITEM = generate_text(999, 30)

# Synthetic documents, grouped by the pipeline stage that should filter them out.
UNKNOWN_LANGUAGE_DOCS = {
    200: None,
    201: "",
    202: "12 34",
    203: "Съешь ещё этих мягких булок",
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(300, 330)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[3], 401: f"{CLEAN_DOCS[6]} ka"}
CONTAMINATED_DOCS = {
    500: f"{generate_text(500, 200)} {BENCHMARK_ITEM} {generate_text(501, 200)}"
}


def write_corpus(spark, data_dir, doc_rows, labels, benchmark_items):
    docs = spark.createDataFrame(
        doc_rows, "doc_id bigint, text string, lang string"
    ).coalesce(2)
    with_conflicting_columns(docs, "score", "keep", "leaks", "original").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    clean_rows = [
        (doc_id, text, "zo" if doc_id % 3 else "ka")
        for doc_id, text in CLEAN_DOCS.items()
    ]
    rows_to_drop = [
        (doc_id, text, None)
        for doc_id, text in (
            UNKNOWN_LANGUAGE_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in (CLEAN_DOCS | LOW_QUALITY_DOCS)
        if doc_id % 2
    ] + [(0, None, None)]
    rows = [*clean_rows, clean_rows[0], *rows_to_drop]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_expected_documents_and_preserves_other_rows(
    spark, planted_corpus
):
    docs = read_corpus_table(spark, planted_corpus, "documents")
    expected_rows = set(docs.collect())
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES[:-1],
        (UNKNOWN_LANGUAGE_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS),
        strict=True,
    ):
        filtered_df = materialize_as_table(stage(spark, docs, planted_corpus))
        assert filtered_df.dtypes == docs.dtypes
        docs, expected_rows = filtered_df, {
            row for row in expected_rows if row.doc_id not in dropped
        }
        assert set(docs.collect()) == expected_rows
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs, planted_corpus).collect()
    assert sorted(row.doc_id for row in encoded_rows) == sorted(CLEAN_DOCS)
    assert all(
        row.round_trip and row.n_tokens == len(row.piece_ids) > 0
        for row in encoded_rows
    )


def test_pipeline_retains_most_documents_and_removes_duplicates(spark, tiny_data):
    texts = dict(
        read_corpus_table(spark, tiny_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    retained_texts = [
        texts[row.doc_id] for row in corpus_pipeline.run(spark, tiny_data).collect()
    ]
    assert (
        len(texts) / 2
        < len(retained_texts)
        == len(set(retained_texts))
        < len(set(texts.values()))
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_unlabelled_corpus_retains_readable_texts_and_logs_warning(
    spark, tmp_path, caplog
):
    rows = [
        (doc_id, text, None)
        for doc_id, text in (
            {0: CLEAN_DOCS[0], 1: CLEAN_DOCS[1]} | UNKNOWN_LANGUAGE_DOCS
        ).items()
    ]
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert sorted(row.doc_id for row in encoded_df.collect()) == [0, 1, 203]
    assert "No document has a language" in caplog.text
