"""Queries that run each operator on a directory of corpus tables, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``conversations`` (conv_id, turn, role, text)
and ``pages`` (page_id, url, html).
"""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from alertctl.llm import chat
from alertctl.llm.alignment import AlignmentFormatter, align_tokens, with_link_support
from alertctl.llm.centroids import cluster_vectors
from alertctl.llm.decontamination import find_leaks
from alertctl.llm.encoding import tokenizer_file
from alertctl.llm.language import fit_language_models, identify_language
from alertctl.llm.licenses import scan_licenses
from alertctl.llm.neighbours import VectorIndex
from alertctl.llm.pieces import encode_pieces
from alertctl.llm.quality import fit_quality_model, grade_documents
from alertctl.llm.sharding import assign_shards, shard_for_key
from alertctl.llm.simhash import compute_simhash_groups
from alertctl.llm.style_tree import extract_main_text
from alertctl.llm.token_files import read_token_files, write_token_files
from alertctl.scratch import materialize_as_table, new_scratch_path
from alertctl.sources.tables import get_table_path

BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24

JUNK, TOXIC, CLEAN = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles, and group documents linked by Hamming distance <= 4."""
    return compute_simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(embeddings.filter(col("vec_id") % 100 == 0))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_file(BYTE_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences cited in each document, and the most restrictive one."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "terms", "coverage", "matches")


def grade_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade ``docs`` on the scale junk < readable but toxic < clean, setting ``keep`` for those likely to be clean.

    Labels with a null ``quality`` are ignored, and a null ``toxic`` is treated as non-toxic.
    """
    readable_grade = when(col("toxic") == 1, TOXIC).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, readable_grade)
    return grade_documents(
        docs,
        fit_quality_model(docs, labels.select("doc_id", grade.alias("grade"))),
        CLEAN,
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return grade_with_labels(docs, labels).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def compute_chat_digests(
    turns: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format ``turns``, then parse the output and hash each conversation's turns and the text in its loss spans.

    A digest needs the full conversation, so the few that were split are reassembled here, and only here. All others
    are hashed in the task that formats them, which avoids shuffling their text.
    """

    def hash_if(condition: Column, text: Column) -> Column:
        return when(condition, sha2(text, 256)).otherwise(text)

    def aggregate_digest(name: str) -> Column:
        sorted_parts = sort_array(
            collect_list(
                struct("part", "piece", hash_if(is_whole, col(name)).alias(name))
            )
        )
        return hash_if(~is_whole, array_join(sorted_parts[name], ""))

    formatted = col("formatted")
    is_whole = col("whole")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return (
        chat.format_chats(turns, turns_per_part=turns_per_part)
        .withColumn("turns", chat.parse_turns(formatted, col("continued_role")))
        .withColumn(
            "trained",
            array_join(chat.extract_trained_texts(formatted, col("loss_spans")), ""),
        )
        .withColumn("lines", array_join(lines, ""))
        .groupBy("conv_id", "whole")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            aggregate_digest("lines").alias("turns_sha256"),
            F.sum(length("trained")).alias("loss_chars"),
            aggregate_digest("trained").alias("loss_sha256"),
            F.sum(length(formatted)).alias("formatted_chars"),
        )
        .drop("whole")
    )


def encode_sentencepiece(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``encode_sentencepiece`` on all documents."""
    return encode_sentencepiece(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_language(
        docs, fit_language_models(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, and return the matches and maximum overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap")
    return find_leaks(docs, benchmark).select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), overlap, "leaks"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added.

    ``size`` is the size of the text and id in bytes, and ``law`` records that the shard depends only on the key.
    """
    text = coalesce("text", lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def compute_alignment_digests(docs: DataFrame) -> DataFrame:
    """Align the byte-level and SentencePiece tokens of ``docs``, and summarise each document's groups and links."""
    count_fields = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "groups",
        "n_links": "links",
    }
    count_schema = ", ".join(f"{name} bigint" for name in count_fields)

    @arrow_udf(
        f"{count_schema}, groups_sha256 string, pairs array<bigint>, pair_links array<int>"
    )
    def summarize_alignments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        formatter = AlignmentFormatter()
        for aligned in batches:
            columns = {
                name: aligned.field(field).value_lengths().cast("int64")
                for name, field in count_fields.items()
            }
            digests = [
                sha256(groups).hexdigest() if groups else ""
                for groups in formatter(aligned).to_pylist()
            ]
            columns["groups_sha256"] = pa.array(digests, pa.string())
            columns |= {name: aligned.field(name) for name in ("pairs", "pair_links")}
            yield pa.record_batch(columns).to_struct_array()

    tokenizer_paths = map(tokenizer_file, (BYTE_TOKENIZER, PIECE_MODEL))
    summaries = with_link_support(
        align_tokens(
            docs.select("doc_id", "text"), *tokenizer_paths, then=summarize_alignments
        ).drop("text")
    )
    return summaries.select(
        "doc_id", *count_fields, "n_best", "count_sum", "groups_sha256"
    )


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_alignment_digests`` on all documents."""
    return compute_alignment_digests(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, and add the cluster inertia, total inertia and centroid digest."""
    members, clusters = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 40, 64, rounds=5, seed=2
    )
    clusters = materialize_as_table(clusters)
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").try_cast("bigint").alias("cluster_inertia"),
        lit(clusters.agg(F.sum("inertia")).first()[0])
        .try_cast("bigint")
        .alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return members.join(broadcast(cluster_stats), "cluster").select(
        *members.columns, *cluster_stats.columns[1:]
    )
