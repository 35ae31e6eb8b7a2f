"""Read and write Simple-8b files of token ids for training, in document order.

A token file is a sequence of frames, each containing whole documents. A frame consists of
little-endian 64-bit integers: a magic number, six section lengths, and the sections themselves.
These are the document ids, the indices of null document ids, each document's token offset, and the
words, block offsets and escapes of `simple8b.Packed`.

Tasks write the files directly, using names unique to each attempt, and Spark then commits a Parquet
manifest. Only files listed in the manifest belong to the output, so orphan files from failed or
duplicate attempts are never read. The folder must be on a file system that PyArrow supports.
"""

import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.llm import simple8b
from passagemill.llm.arrays import as_lists
from passagemill.llm.rows import text
from passagemill.llm.segments import ENCODING_SLICE_BYTES
from passagemill.llm.tasks import cache_per_worker, split_batch
from passagemill.llm.tokenizer_files import TokenizerFile, library_encoder
from passagemill.operators.partitioning import get_max_tasks, get_task_slots
from passagemill.operators.ranking import with_exclusive_prefix_sum
from passagemill.sources.storage import (
    exists,
    is_complete,
    join_path,
    materialize,
    qualify_path,
    write_parquet,
)

_MAGIC = b"S8BTOK01"
_N_SECTIONS = 6
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file_no bigint, name string, n_docs bigint, n_ids bigint"


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    packed: simple8b.Packed

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            np.flatnonzero(self.doc_ids.is_null()),
            self.offsets,
            self.packed.words.view(np.int64),
            self.packed.block_offsets,
            self.packed.escapes,
        ]
        return (
            _MAGIC
            + np.concatenate(
                [list(map(len, sections)), *sections], dtype="<i8"
            ).tobytes()
        )


def read_frames(path: str) -> Iterator[Frame]:
    """Yield the frames of a token file one at a time. Does not require a Spark session."""
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_stream(fs_path) as stream:
        while magic := stream.read(len(_MAGIC)):
            if magic != _MAGIC:
                raise ValueError(f"{path} is not a token file")
            lengths = np.frombuffer(stream.read(8 * _N_SECTIONS), "<i8", _N_SECTIONS)
            body = np.frombuffer(stream.read(8 * lengths.sum()), "<i8", lengths.sum())
            doc_ids, null_indices, offsets, words, *tables = np.split(
                body, lengths.cumsum()[:-1]
            )
            doc_ids = pa.array(
                doc_ids, mask=np.isin(np.arange(len(doc_ids)), null_indices)
            )
            yield Frame(doc_ids, offsets, simple8b.Packed(words.view("<u8"), *tables))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    file_text_bytes: int = 48 << 20,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not exist. Each file covers a ``doc_id`` range with about ``file_text_bytes`` of
    text.

    Null or empty text produces only ``end_id``, and texts are never truncated. Null document ids
    sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Other
    columns are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    folder = qualify_path(spark, path)
    get_encoder = cache_per_worker(
        spark, library_encoder, tokenizer.content, tokenizer.is_sentencepiece
    )

    def encode_frame(batch: pa.RecordBatch) -> Frame:
        encoded = get_encoder()(batch["text"])
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy().astype(np.int64), offsets[1:], end_id
        )
        return Frame(
            batch["doc_id"], offsets + np.arange(len(offsets)), simple8b.pack(token_ids)
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in split_batch(batch, ENCODING_SLICE_BYTES)
        )
        return _write_file(
            folder, TaskContext.get().partitionId(), map(encode_frame, slices)
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), text())
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_files = max(math.ceil(n_bytes / file_text_bytes), get_task_slots(spark))
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Duplicate rows are interchangeable, so the input partition id can spread them across files.
    partitioned_texts = texts.repartitionByRange(
        n_files, *sort_keys, F.spark_partition_id()
    )
    sorted_texts = partitioned_texts.sortWithinPartitions(*sort_keys)
    files = materialize(sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    manifest = with_exclusive_prefix_sum(files, F.col("n_ids"), ["file_no"], "start")
    write_parquet(manifest, join_path(folder, _MANIFEST))


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode the output of `write_token_files` into one row per document.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids_crc32`` (a checksum
    of the decoded ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    """
    folder = qualify_path(spark, path)
    manifest_path = join_path(folder, _MANIFEST)
    if not is_complete(spark, manifest_path):
        raise FileNotFoundError(f"{path} holds no complete token files")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            for frame in read_frames(join_path(folder, entry["name"])):
                yield _frame_to_record_batch(frame, start, with_ids)
                start += frame.offsets[-1]
            if start != entry["start"] + entry["n_ids"]:
                raise ValueError(
                    f"{entry['name']} does not hold the ids that the manifest lists"
                )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        manifest_path
    )
    n_tasks = min(max(manifest.count(), 1), get_max_tasks(spark))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema += ", ids array<bigint>" if with_ids else ""
    return manifest.repartitionByRange(n_tasks, "file_no").mapInArrow(
        read_partition, schema
    )


def _write_file(
    folder: str, file_no: int, frames: Iterator[Frame]
) -> Iterator[pa.RecordBatch]:
    """Write the frames to a file and yield its manifest row. Do nothing if there are no frames."""
    first_frame = next(frames, None)
    if first_frame is None:
        return
    name = f"tokens-{file_no:07d}-{uuid.uuid4().hex}.s8b"
    n_docs = 0
    n_ids = 0
    file_system, fs_path = _resolve_filesystem(folder)
    file_system.create_dir(fs_path)
    with file_system.open_output_stream(join_path(fs_path, name)) as stream:
        for frame in chain([first_frame], frames):
            stream.write(frame.to_bytes())
            n_docs, n_ids = n_docs + len(frame.doc_ids), n_ids + int(frame.offsets[-1])
    row = {"file_no": file_no, "name": name, "n_docs": n_docs, "n_ids": n_ids}
    yield pa.RecordBatch.from_pylist([row])


def _frame_to_record_batch(frame: Frame, start: int, with_ids: bool) -> pa.RecordBatch:
    token_ids = frame.packed.unpack(0, frame.offsets[-1])
    columns = {
        "doc_id": frame.doc_ids,
        "start": start + frame.offsets[:-1],
        "n_tokens": np.diff(frame.offsets),
        "ids_crc32": list(
            map(zlib.crc32, np.split(token_ids.astype("<u4"), frame.offsets[1:-1]))
        ),
    }
    if with_ids:
        columns["ids"] = as_lists(token_ids, frame.offsets)
    return pa.record_batch(columns)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark path, which is not percent-encoded."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
