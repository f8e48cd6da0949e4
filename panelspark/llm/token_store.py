"""Binary storage for a tokenized corpus, giving data loaders random access to any token.

A store is a directory of ``.dac`` files plus a Parquet ``manifest`` table. The manifest lists each
``file`` with its ``documents`` and ``tokens`` counts and its ``start`` offset in the global token
stream. It is written last, and only the files it lists are part of the store.

Each file starts with the 8 magic bytes ``DACODES1``, followed by sections. A section is an int64
byte length followed by its payload, padded to a multiple of 8 bytes. All numbers are little-endian.

1. int64: the chunk width of each level
2. int64: the document ids; documents with a null id come first and have no entry
3. int64: the offset of each document's first token, followed by the total token count
4. three sections per level: chunks, continuation bitmap and rank directory
"""

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from panelspark.llm.arrays import lengths_to_offsets
from panelspark.llm.direct_codes import DirectCodes, Level, downcast_unsigned
from panelspark.llm.frames import text_key, add_prefix_sum
from panelspark.llm.texts import TextBatch
from panelspark.llm.tokenizing import Encoder
from panelspark.sources import filesystem
from panelspark.sources.workspace import materialize

_MAGIC = b"DACODES1"
_MANIFEST_SCHEMA = "file string, documents long, tokens long"
# Large enough that most words repeat within a task and hit the encoder's cache.
_TASK_BYTES = 80 << 20
_SLICE_BYTES = 2 << 20
_DOCUMENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class TokenFile:
    """A ``.dac`` file. Document ``i`` has tokens ``codes.between(offsets[i], offsets[i + 1])``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: DirectCodes

    @classmethod
    def open(cls, uri: str) -> Self:
        """Open a token file without decoding it. Local files are memory-mapped."""
        fs, path = _resolve_filesystem(uri)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        if content[:8].tobytes() != _MAGIC:
            raise ValueError(f"{uri} is not a token file")
        widths, non_null_ids, offsets, *level_sections = _iter_sections(content, uri)
        non_null_ids = non_null_ids.view("<i8")
        offsets = offsets.view("<i8")
        level_parts = zip(
            widths.view("<i8").tolist(),
            level_sections[::3],
            level_sections[1::3],
            level_sections[2::3],
            strict=True,
        )
        levels = [
            Level(width, chunks, bitmap.view("<u8"), directory.view("<i8"))
            for width, chunks, bitmap, directory in level_parts
        ]
        null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
        doc_ids = pa.concat_arrays([null_ids, pa.array(non_null_ids)])
        return cls(doc_ids, offsets, DirectCodes(int(offsets[-1]), levels))

    def save(self, uri: str) -> None:
        """Write to a temporary file and rename it, so that task retries are safe."""
        levels = self.codes.levels
        metadata = [
            [level.width for level in levels],
            self.doc_ids.drop_null(),
            self.offsets,
        ]
        sections = [np.asarray(values, "<i8") for values in metadata]
        sections += [
            part
            for level in levels
            for part in (level.chunks, level.bitmap, level.directory)
        ]
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as sink:
            sink.write(_MAGIC)
            for section in sections:
                sink.write(section.nbytes.to_bytes(8, "little"))
                sink.write(section.tobytes() + bytes(-section.nbytes % 8))
        fs.move(temp_path, path)


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 4_000_000,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write a store sorted by ``doc_id``.

    A null or empty text produces only ``end_id``. Every row is a separate document: rows with the
    same id are stored consecutively in a deterministic order, and rows with a null id come first.
    Empty input produces an empty store, and other columns are ignored. Raises ``FileExistsError``
    if ``store_dir`` already contains a store.

    The texts are range-partitioned in a single shuffle. Each task streams its partition and rolls
    over to a new file once it has at least ``file_tokens`` tokens; documents are never split across
    files. ``tokenizer_path`` is read only on the driver. Tasks write through PyArrow, which must
    support the filesystem of ``store_dir``.
    """
    spark = docs.sparkSession
    store_dir = filesystem.qualify_path(spark, store_dir)
    if filesystem.exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    tokenizer = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so default to single-threaded tokenization.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        slices = _encode_slices(batches, Encoder(tokenizer.value), end_id)
        for file_index, file in enumerate(_build_token_files(slices, file_tokens)):
            name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}.dac"
            file.save(f"{store_dir}/{name}")
            entry = {
                "file": name,
                "documents": len(file.doc_ids),
                "tokens": file.codes.size,
            }
            yield pa.RecordBatch.from_pylist([entry])

    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        math.ceil(total_bytes / _TASK_BYTES / parallelism), 1
    )
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text", text_key().alias("tie"))
        .repartitionByRange(num_partitions, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    # Materialize now: recomputing would resample the range boundaries and write different files.
    written_files = materialize(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token_files"
    )
    manifest = add_prefix_sum(written_files, [col("file")], col("tokens"), "start")
    manifest.write.parquet(f"{store_dir}/manifest")


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global token stream. ``ids`` is a binary column of
    little-endian uint32 token ids, the format that data loaders consume.
    """
    store_dir = filesystem.qualify_path(spark, store_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile.open(f"{store_dir}/{entry['file']}")
            for batch_start in range(0, len(file.doc_ids), _DOCUMENT_BATCH_SIZE):
                offsets = file.offsets[
                    batch_start : batch_start + _DOCUMENT_BATCH_SIZE + 1
                ]
                token_ids = file.codes.between(
                    int(offsets[0]), int(offsets[-1])
                ).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids.slice(batch_start, _DOCUMENT_BATCH_SIZE),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": TextBatch(
                            token_ids.view(np.uint8), 4 * (offsets - offsets[0])
                        ).to_arrow(),
                    }
                )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{store_dir}/manifest"
    )
    num_partitions = max(manifest.count() // 8, spark.sparkContext.defaultParallelism)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest.repartition(num_partitions).mapInArrow(read_files, schema)


def _encode_slices(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and token ids for each slice of documents."""
    for batch in batches:
        for rows, texts in TextBatch.of(batch["text"]).slices(_SLICE_BYTES):
            token_ids, offsets = encoder.encode(texts)
            # Copy the ids, since a zero-copy slice would keep the batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][rows]])
            yield doc_ids, np.diff(offsets) + 1, downcast_unsigned(
                np.insert(token_ids, offsets[1:], end_id)
            )
            pa.default_memory_pool().release_unused()


def _build_token_files(
    slices: Iterable[tuple], file_tokens: int
) -> Iterator[TokenFile]:
    def flush() -> TokenFile:
        doc_ids, lengths, token_ids = zip(*pending)
        pending.clear()
        token_ids = np.concatenate(token_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return TokenFile(
            pa.concat_arrays(doc_ids), offsets, DirectCodes.encode(token_ids)
        )

    pending = []
    for encoded_slice in slices:
        pending.append(encoded_slice)
        if sum(len(token_ids) for *_, token_ids in pending) >= file_tokens:
            yield flush()
    if pending:
        yield flush()


def _iter_sections(content: np.ndarray, uri: str) -> Iterator[np.ndarray]:
    offset = len(_MAGIC)
    while offset < len(content):
        size = int.from_bytes(content[offset : offset + 8].tobytes(), "little")
        if offset + 8 + size > len(content):
            raise ValueError(f"{uri} is cut off")
        yield content[offset + 8 : offset + 8 + size]
        offset += 8 + size + -size % 8


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI.

    PyArrow takes local paths verbatim and uses the ``s3`` scheme instead of ``s3a`` or ``s3n``.
    """
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri))
    return FileSystem.from_uri(uri if "://" in uri else os.path.abspath(uri))
