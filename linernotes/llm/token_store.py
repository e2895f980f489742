"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

A store is a directory containing:

- ``frames/*.zst``: one Zstandard frame per document, concatenated in ascending ``doc_id`` order.
  Frames hold little-endian unsigned ids, 16-bit if the vocabulary fits and 32-bit otherwise.
- ``index/``: Parquet table with each document's ``shard``, ``file``, frame ``offset`` and ``size``,
  ``n_tokens``, token offset within the shard, and the hash of the required dictionary.
- ``shards/``: Parquet table with the global token offset of each shard.
- ``dictionary/``: single-row Parquet table with the dictionary and the id width. It is written
  last and serves as the commit marker for the store.

The dictionary lets even short documents compress well, and reading a document takes one range read.
Each task attempt writes its own file and only committed attempts are indexed, so a lost executor
leaves at most an orphaned file.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.errors import TableExistsError, TableNotFoundError
from linernotes.llm.documents import sanitized_text
from linernotes.llm.ragged import (
    offsets_from_sizes,
    is_run_start,
    pack_lists,
    unpack_lists,
)
from linernotes.llm.tasks import slices_by_size, text_batches, make_text_udf
from linernotes.llm.tokenizing import ENCODING_SLICE_BYTES, id_checksums, shared_encoder
from linernotes.storage.filesystem import exists, is_committed, qualify_path
from linernotes.storage.scratch import write_and_read

# Tokens per training sample, taken from the start of a document where a dictionary helps most.
SAMPLE_IDS = 1024

# Adjacent frames are coalesced into one read of up to this many bytes.
READ_BYTES = 4 * 2**20

_INDEX_SCHEMA = """doc_id bigint, shard int, file string, offset bigint, size bigint,
    start_in_shard bigint, n_tokens bigint, dictionary_sha256 string"""
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
)


@dataclass(frozen=True)
class Codec:
    """Converts between token id lists and compressed Zstandard frames."""

    dictionary: bytes
    id_bytes: int

    @classmethod
    def train(cls, samples: pa.Array, id_bytes: int, dictionary_bytes: int) -> "Codec":
        """Train a dictionary, falling back to the raw samples if there are too few to train on."""
        ids, offsets = unpack_lists(samples)
        ids = ids.astype(f"<u{id_bytes}")
        serialized = sorted(
            ids[start:stop].tobytes() for start, stop in pairwise(offsets)
        )
        try:
            dictionary = zstandard.train_dictionary(
                dictionary_bytes, serialized
            ).as_bytes()
        except zstandard.ZstdError:
            # Leading zeros prevent raw content from being mistaken for a dictionary header.
            dictionary = bytes(8) + b"".join(serialized)[:dictionary_bytes]
        return cls(dictionary, id_bytes)

    @property
    def sha256(self) -> str:
        """The SHA-256 digest that identifies the dictionary in the index."""
        return hashlib.sha256(self.dictionary).hexdigest()

    def compress(self, id_lists: pa.Array, level: int) -> list[bytes]:
        """Compress each list of token ids into its own checksummed frame."""
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        zstd_dict.precompute_compress(level=level)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        ids, offsets = unpack_lists(id_lists)
        ids = ids.astype(f"<u{self.id_bytes}")
        return [
            compressor.compress(ids[a:b].tobytes())
            for a, b in pairwise(offsets.tolist())
        ]

    def decompress(self, frames: Iterable[bytes]) -> pa.ListArray:
        """Decompress each frame into a list of token ids."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        buffers = [decompressor.decompress(frame) for frame in frames]
        ids = np.frombuffer(b"".join(buffers), f"<u{self.id_bytes}").astype(np.int32)
        return pack_lists(
            ids, offsets_from_sizes([len(buf) // self.id_bytes for buf in buffers])
        )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encode: Callable[[pa.Array], pa.ListArray],
    codec: Codec,
    level: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.zst"
    file_system, path = _resolve_uri(folder)
    file_system.create_dir(path)
    n_tokens = 0
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None
    ) as file:
        for batch in text_batches(chain([first_batch], batches), ENCODING_SLICE_BYTES):
            id_lists = encode(batch["text"])
            frames = codec.compress(id_lists, level)
            byte_offsets = file.tell() + offsets_from_sizes(
                [len(frame) for frame in frames]
            )
            token_offsets = n_tokens + unpack_lists(id_lists)[1]
            n_tokens = token_offsets[-1]
            file.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(frames), shard, np.int32),
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "start_in_shard": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "dictionary_sha256": pa.repeat(codec.sha256, len(frames)),
                }
            )


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries into batches that can each be fetched with one range read."""
    entries = entries.sort_by([("shard", "ascending"), ("offset", "ascending")])
    sizes = entries["size"].to_numpy()
    gaps = entries["offset"].to_numpy() - offsets_from_sizes(sizes)[:-1]
    starts = np.flatnonzero(is_run_start(entries["shard"].to_numpy(), gaps)).tolist()
    for start, stop in pairwise([*starts, len(sizes)]):
        for s in slices_by_size(sizes[start:stop], READ_BYTES):
            yield entries[start:stop][s]


def _read_frames(
    batches: Iterable[pa.RecordBatch], folder: str, codec: Codec
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_uri(folder)
    expected_hashes = [codec.sha256]
    for entries in chain.from_iterable(map(_coalesce_reads, batches)):
        if entries["dictionary_sha256"].unique().to_pylist() != expected_hashes:
            raise ValueError(
                f"The frames in {folder} were written with another dictionary."
            )
        offsets = offsets_from_sizes(entries["size"].to_numpy()).tolist()
        with file_system.open_input_file(f"{path}/{entries['file'][0]}") as file:
            data = file.read_at(offsets[-1], entries["offset"][0].as_py())
        id_lists = codec.decompress(
            data[start:stop] for start, stop in pairwise(offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_crc32": id_checksums(id_lists),
                "ids": id_lists,
            }
        )


def _sample_token_ids(
    texts: DataFrame, encode: Callable[[pa.Array], pa.ListArray], sample_size: int
) -> pa.Array:
    """Return the leading ids of up to ``sample_size`` documents, hash-sampled across the table."""
    bucket = F.pmod(F.xxhash64("doc_id", "text"), max(texts.count(), 1))
    ids = make_text_udf(encode, "array<int>")("text")
    sampled = texts.filter(bucket < sample_size).select(
        bucket.alias("chance"), F.slice(ids, 1, SAMPLE_IDS)
    )
    return (
        sampled.toDF("chance", "ids")
        .orderBy("chance", "ids")
        .limit(sample_size)
        .toArrow()["ids"]
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    sample_documents: int = 4000,
    dictionary_bytes: int = 110 * 2**10,
    level: int = 3,
) -> None:
    """Tokenize each text, append ``end_id`` and write a new token store at ``path``.

    The dictionary is trained on at most ``sample_documents`` documents, which only affects file
    size. Executors write the files through PyArrow, which must be able to open ``path``.

    All rows are stored, including duplicates. Null ids sort last, and rows with the same id are
    ordered by text hash. Null or empty text is stored as just ``end_id``, and long text is not
    truncated. Other columns are ignored. Empty input produces a store with no frames.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise TableExistsError(f"{path} already exists.")
    get_encoder = shared_encoder(spark, tokenizer_file)

    def encode(texts: pa.Array) -> pa.ListArray:
        return get_encoder().encode(texts, end_id)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    id_bytes = 2 if max(get_encoder().vocabulary_size, end_id + 1) <= 2**16 else 4
    samples = _sample_token_ids(texts, encode, sample_documents).combine_chunks()
    codec = Codec.train(samples, id_bytes, dictionary_bytes)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    folder = qualify_path(spark, f"{path}/frames")
    write_shard = partial(
        _write_shard, folder=folder, encode=encode, codec=codec, level=level
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index = write_and_read(
        sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA), f"{path}/index"
    )

    # There is only one row per write task, so the unpartitioned window is safe.
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_totals.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )
    header = pa.table({"dictionary": [codec.dictionary], "id_bytes": [id_bytes]})
    spark.createDataFrame(header).write.parquet(f"{path}/dictionary")


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read the stored documents as ``(doc_id, start, n_tokens, ids_crc32, ids)``.

    ``start`` is the document's global token offset. ``where`` is a predicate on the index, for
    example on ``doc_id``; only the matching frames are read.
    """
    if not is_committed(spark, f"{path}/dictionary"):
        raise TableNotFoundError(f"{path} is not a complete token store.")
    dictionary, id_bytes = spark.read.parquet(f"{path}/dictionary").first()
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    shards = spark.read.schema("shard int, shard_start bigint").parquet(
        f"{path}/shards"
    )
    folder = qualify_path(spark, f"{path}/frames")
    read_frames = partial(
        _read_frames, folder=folder, codec=Codec(bytes(dictionary), id_bytes)
    )
    return (
        (index if where is None else index.filter(where))
        # Small enough to broadcast: 12 bytes per task that wrote the store.
        .join(F.broadcast(shards), "shard")
        .withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
        .mapInArrow(read_frames, _DOCUMENT_SCHEMA)
    )
