"""Token id storage in Arrow IPC files of fixed-length sequences, which a trainer can memory-map and index.

Each file is an Arrow stream with a footer that indexes its record batches. It holds a range of document ids, with
the documents packed contiguously in ascending order, one row per sequence:

``input_ids``       fixed-size list of uint16, or of uint32 for a larger vocabulary
``attention_mask``  fixed-size list of booleans, false where a file's last sequence is padded
``documents``       the ``doc_id``, ``offset`` and ``n_tokens`` of each document that begins in the sequence

Every task attempt writes to unique file names. The Parquet table ``manifest``, which Spark commits last, lists
the valid files, so losing an executor mid-attempt leaves at worst an orphaned file that is never read.
"""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from string import ascii_letters, digits, punctuation
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from alertctl import paths
from alertctl.llm.columns import sanitize_text
from alertctl.llm.encoding import ENCODING_SLICE_BYTES, CACHE_BYTES, CachedWordEncoder
from alertctl.llm.tasks import cache_per_worker, iter_text_slices, get_utf8_buffers
from alertctl.llm.words import lengths_to_bounds

_MANIFEST_SCHEMA = "file string, task bigint, part bigint, n_documents bigint, n_tokens bigint, n_sequences bigint"
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)

_TOKENS_PER_BATCH = 1 << 19
_WORDS_PER_CALL = 512

# Unicode has no whitespace above this code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library and appends ``end_id`` to each.

    Special token strings are treated as ordinary text. A plain byte-level tokenizer never merges a word with the
    whitespace or punctuation after it, so texts are split there and each distinct word is encoded once and cached.
    All other tokenizers encode whole texts.
    """

    def __init__(
        self, definition: str, end_id: int, memo_bytes: int = CACHE_BYTES
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_safe_split_table(json.loads(definition))
        self._memo = CachedWordEncoder(
            self._encode_words if self._cuts.any() else self._encode_whole, memo_bytes
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        self._end_id = end_id
        self.id_type = (
            np.uint16
            if max(len(self._token_bytes) - 1, end_id) < 1 << 16
            else np.uint32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        data, offsets = get_utf8_buffers(texts)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        encoded = self._memo.encode(data, offsets, self._cuts.take(byte_pairs))
        bounds = encoded.offsets.to_numpy()
        return (
            np.insert(
                encoded.values.to_numpy().astype(self.id_type), bounds[1:], self._end_id
            ),
            np.diff(bounds) + 1,
        )

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words joined at safe boundaries to amortize call overhead, then split the ids by word length."""
        data, offsets = get_utf8_buffers(pa.array(words, pa.large_string()))
        joins_previous = self._cuts[data[offsets[:-1] - 1], data[offsets[:-1]]]
        joins_previous[::_WORDS_PER_CALL] = False
        chunk_bounds = [*np.flatnonzero(~joins_previous), len(words)]
        token_ids = b"".join(
            self._encode_whole(
                ["".join(words[start:stop]) for start, stop in pairwise(chunk_bounds)]
            )
        )
        bounds = 4 * np.searchsorted(
            lengths_to_bounds(self._token_bytes[np.frombuffer(token_ids, np.int32)]),
            offsets,
        )
        return [token_ids[start:end] for start, end in pairwise(bounds.tolist())]


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that the tokenizer is guaranteed to split between."""
    safe_splits = np.zeros((256, 256), bool)
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain = not definition.get("normalizer") and all(
        token["special"] for token in definition["added_tokens"]
    )
    affixes = (
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
        pre_tokenizer.get("add_prefix_space"),
    )
    if (
        is_byte_level
        and is_plain
        and not any(affixes)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        safe_splits[:, list(b" \t\r\n")] = True
        safe_splits[
            [
                chr(code_point).encode()[-1]
                for code_point in range(_MAX_WHITESPACE_CODE_POINT + 1)
                if chr(code_point).isspace()
            ]
        ] = False
        safe_splits[
            np.ix_(list((ascii_letters + digits).encode()), list(punctuation.encode()))
        ] = True
    return safe_splits


class _SequencePacker:
    """Buffers one file's documents and packs them into record batches with a fixed number of sequences."""

    def __init__(self, length: int, id_type: type) -> None:
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self._length = length
        self._batch_tokens = max(1, _TOKENS_PER_BATCH // length) * length
        self._ids = np.empty(0, id_type)
        self._documents = pa.schema(_DOCUMENT_TYPE).empty_table()

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Buffer the documents and yield any full batches."""
        documents = pa.table(
            [
                doc_ids,
                self.n_tokens + lengths_to_bounds(token_counts)[:-1],
                token_counts,
            ],
            pa.schema(_DOCUMENT_TYPE),
        )
        self._documents = pa.concat_tables([self._documents, documents])
        self._ids = np.concatenate([self._ids, token_ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        while len(self._ids) >= self._batch_tokens:
            yield self._cut()

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Flush any remaining tokens as a final, possibly shorter batch."""
        if len(self._ids):
            yield self._cut()

    def _cut(self) -> pa.RecordBatch:
        token_ids, self._ids = np.split(self._ids, [self._batch_tokens])
        padded_ids = np.pad(token_ids, (0, -len(token_ids) % self._length))
        sequence_bounds = self.n_sequences * self._length + np.arange(
            0, len(padded_ids) + 1, self._length
        )
        doc_starts = self._documents["offset"].to_numpy()
        doc_bounds = np.searchsorted(doc_starts, sequence_bounds)
        batch_docs = self._documents.set_column(
            1, "offset", pa.array(doc_starts % self._length)
        )[: doc_bounds[-1]]
        self._documents = self._documents[doc_bounds[-1] :]
        self.n_sequences += len(sequence_bounds) - 1
        documents = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in batch_docs],
            fields=list(_DOCUMENT_TYPE),
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded_ids), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded_ids)) < len(token_ids)), self._length
            ),
            pa.ListArray.from_arrays(pa.array(doc_bounds, pa.int32()), documents),
        ]
        return pa.record_batch(columns, self.schema)


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text with the ``tokenizers`` file at ``tokenizer_path`` and write the ids to a new ``directory``.

    The directory must be accessible to both Spark and Arrow: a shared mount, HDFS or an object store. Documents are
    range-partitioned by integer id in a single shuffle; a task rolls over to a new file after ``tokens_per_file``.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Null ids sort first.
    Rows with duplicate ids are all written, ordered by a hash of the text. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "Sequences need at least one token, and ids cannot be negative."
        )
    get_encoder = cache_per_worker(
        docs.sparkSession,
        TextEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
    )
    resolve_path = _make_path_resolver(docs.sparkSession, directory)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        n_tokens = 0
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                token_ids, token_counts = get_encoder().encode(
                    batch["text"][text_slice]
                )
                yield (batch["task"][0].as_py(), n_tokens // tokens_per_file), batch[
                    "doc_id"
                ][text_slice], token_ids, token_counts
                n_tokens += len(token_ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_path()
        file_system.create_dir(root)
        for (task, part), chunks in groupby(encode_batches(batches), itemgetter(0)):
            file_name = f"tokens-{task:05}-{part:03}-{uuid4().hex}.arrow"
            packer = _SequencePacker(sequence_length, get_encoder().id_type)
            with file_system.open_output_stream(
                f"{root}/{file_name}"
            ) as sink, pa.ipc.new_file(sink, packer.schema) as writer:
                for batch in chain(
                    chain.from_iterable(packer.add(*chunk[1:]) for chunk in chunks),
                    packer.finish(),
                ):
                    writer.write_batch(batch)
            file_stats = {
                "n_documents": packer.n_documents,
                "n_tokens": packer.n_tokens,
                "n_sequences": packer.n_sequences,
            }
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "task": task, "part": part, **file_stats}]
            )

    texts_df = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("task", spark_partition_id())
    )
    partitioned_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per file, with its counts and the global offsets ``first_token`` and ``first_sequence``."""
    cumulative_window = Window.orderBy("task", "part")
    offset_columns = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(paths.literal(f"{directory}/manifest"))
        .withColumns(offset_columns)
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. Files are read one record batch at a time.
    """
    resolve_path = _make_path_resolver(spark, directory)

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_path()
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["first_token"])

    files_df = read_manifest(spark, directory).select("file", "first_token")
    partitioned_df = files_df.repartition(max(1, files_df.count()))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Reads are zero-copy with ``pyarrow.memory_map``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._reader = pa.ipc.open_file(source)
        self._rows_per_batch = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._rows_per_batch + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_index, row = divmod(range(len(self))[index], self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents in order, using the output schema of ``read_token_files``."""
        token_ids = np.empty(0, "<u4")
        pending_docs = pa.array([], _DOCUMENT_TYPE)
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            token_ids = np.concatenate(
                [
                    token_ids,
                    batch["input_ids"]
                    .flatten()
                    .filter(batch["attention_mask"].flatten()),
                ]
            )
            pending_docs = pa.concat_arrays(
                [pending_docs, batch["documents"].flatten()]
            )
            bounds = lengths_to_bounds(pending_docs.field("n_tokens").to_numpy())
            bounds = bounds[bounds <= len(token_ids)]
            complete_docs = pending_docs[: len(bounds) - 1]
            pending_docs = pending_docs[len(bounds) - 1 :]
            buffers = [
                None,
                pa.py_buffer((4 * bounds).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": complete_docs.field("doc_id"),
                    "start": first_token + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(complete_docs), buffers
                    ),
                }
            )
            token_ids = token_ids[bounds[-1] :]
            first_token = first_token + bounds[-1]


def _make_path_resolver(
    spark: SparkSession, directory: str
) -> Callable[[], tuple[FileSystem, str]]:
    """Return a function that tasks call to resolve the Spark path ``directory`` to an Arrow file system and path."""
    scheme, location = paths.qualify_path(spark, directory).rstrip("/").split(":", 1)
    if scheme == "file":
        return lambda: FileSystem.from_uri(location)
    return lambda: FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{location}")
