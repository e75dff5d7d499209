"""Compressed on-disk storage for token ids, with random access to individual documents.

    manifest.json    id width, end id, and SHA-256 of the tokenizer and of the dictionary; written last
    dictionary.zstd  the Zstandard dictionary shared by all documents
    shards/*.bin     a header (magic, id width, dictionary hash), then one Zstandard frame per document
    index/           Parquet, one row per document: its file, frame offset, frame length and token count
    starts/          Parquet, one row per shard: the number of ids in all preceding shards

Ids are little-endian and documents are sorted by ascending `doc_id`, within and across shards. Short documents
compress poorly on their own, so the shared dictionary supplies the missing context.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.llm.arrays import (
    flatten_list_array,
    limit_arrow_batch_size,
    build_list_array,
    counts_to_offsets,
    broadcast_worker_resource,
    iter_batch_slices,
    build_string_array,
)
from siftwork.llm.documents import ROW_KEY_COLUMNS, select_keyed_texts
from siftwork.llm.tokenizing import (
    ID_BYTES,
    TextEncoder,
    library_encoder,
    load_tokenizer,
    read_tokenizer_json,
)

MAGIC = b"SIFTTOK1"
INDEX_SCHEMA = "doc_id long, shard long, file string, offset long, length long, start_in_shard long, n_tokens long"
SHARD_START_SCHEMA = "shard long, start long"
SAMPLED_CHARACTERS = 8_192
HADOOP_S3_SCHEME_PATTERN = r"\As3[an]://"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and path."""
    location = (
        re.sub(HADOOP_S3_SCHEME_PATTERN, "s3://", folder)
        if ":/" in folder
        else os.path.abspath(folder)
    )
    return FileSystem.from_uri(location)


def _serialise_tokens(
    encoder: TextEncoder, texts: pa.Array, manifest: dict
) -> list[bytes]:
    ids, offsets = flatten_list_array(encoder.encode(texts))
    terminated_ids = np.insert(
        ids.to_numpy().astype(f"<u{manifest['id_bytes']}"),
        offsets[1:],
        manifest["end_id"],
    )
    return [
        terminated_ids[start:end].tobytes()
        for start, end in pairwise(offsets + np.arange(len(offsets)))
    ]


def _sample_text_spans(texts: DataFrame, sample_size: int) -> pa.Array:
    """Sample up to `sample_size` texts by hash, taking a random span of long ones. Prefiltering keeps each task's top-k small."""
    row_hash = F.xxhash64(*ROW_KEY_COLUMNS)
    sampling_modulus = max(1, texts.count() // (2 * sample_size))
    start = 1 + F.pmod(
        F.xxhash64(row_hash),
        F.greatest(F.length("text") - SAMPLED_CHARACTERS, F.lit(1)),
    ).cast("int")
    span = F.substr("text", start, F.lit(SAMPLED_CHARACTERS)).alias("text")
    candidates = texts.where(F.pmod(row_hash, F.lit(sampling_modulus)) == 0).select(
        row_hash.alias("draw"), span
    )
    return (
        candidates.orderBy("draw").limit(sample_size).toArrow()["text"].combine_chunks()
    )


def _train_dictionary(
    samples: list[bytes], size: int, level: int
) -> tuple[bytes, bool]:
    try:
        return (
            zstandard.train_dictionary(
                size, samples, k=256, d=6, level=level
            ).as_bytes(),
            True,
        )
    except zstandard.ZstdError:
        # Not enough data to train on. Zstandard accepts any bytes as a dictionary, so fall back to the raw samples.
        return (MAGIC + b"".join(samples))[:size], False


def _build_header(manifest: dict) -> bytes:
    return (
        MAGIC
        + bytes([manifest["id_bytes"]])
        + bytes.fromhex(manifest["dictionary_sha256"])
    )


def _make_shard_writer(
    folder: str, manifest: dict, dictionary: bytes, level: int, get_encoder: Callable
) -> Callable:
    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            rows
            for batch in batches
            for rows in iter_batch_slices(
                batch, pc.binary_length(batch["text"]).to_numpy()
            )
        )
        if (first_slice := next(slices, None)) is None:
            return
        # Each task attempt writes its own file. Spark commits only one attempt's index rows, so only its file is referenced.
        task_context, (filesystem, root) = TaskContext.get(), _resolve_filesystem(
            folder
        )
        file_name = (
            f"part-{task_context.partitionId():05d}-{task_context.taskAttemptId()}.bin"
        )
        compressor = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        with filesystem.open_output_stream(f"{root}/shards/{file_name}") as shard:
            byte_offset, token_offset = shard.write(_build_header(manifest)), 0
            for rows in chain([first_slice], slices):
                documents = _serialise_tokens(get_encoder(), rows["text"], manifest)
                frames = list(map(compressor.compress, documents))
                lengths = np.array([len(frame) for frame in frames])
                n_tokens = np.array(
                    [len(document) // manifest["id_bytes"] for document in documents]
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": np.full(len(rows), task_context.partitionId()),
                        "file": pa.repeat(file_name, len(rows)),
                        "offset": byte_offset + counts_to_offsets(lengths)[:-1],
                        "length": lengths,
                        "start_in_shard": token_offset
                        + counts_to_offsets(n_tokens)[:-1],
                        "n_tokens": n_tokens,
                    }
                )
                byte_offset, token_offset = (
                    byte_offset + shard.write(b"".join(frames)),
                    token_offset + n_tokens.sum(),
                )

    return write_shard


def _compute_shard_starts(index: DataFrame) -> DataFrame:
    # The unpartitioned window only processes one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    return shard_totals.select(
        "shard",
        F.coalesce(F.sum("tokens").over(preceding_shards), F.lit(0)).alias("start"),
    )


def _read_frames(folder: str, header: bytes, index: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the compressed frame for each index row. Contiguous frames are fetched in a single read."""
    filesystem, root = _resolve_filesystem(folder)
    shard, offset, length = (
        index[column].to_numpy() for column in ("shard", "offset", "length")
    )
    run_boundaries = (
        np.flatnonzero(
            (shard[1:] != shard[:-1]) | (offset[1:] != (offset + length)[:-1])
        )
        + 1
    )
    for run_start, run_end in pairwise([0, *run_boundaries, len(index)]):
        file_name, frame_offsets = index["file"][run_start].as_py(), counts_to_offsets(
            length[run_start:run_end]
        )
        with filesystem.open_input_file(f"{root}/shards/{file_name}") as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{file_name} was not written with this store's dictionary"
                )
            data = file.read_at(frame_offsets[-1], offset[run_start])
        yield from (data[start:stop] for start, stop in pairwise(frame_offsets))


class TokenStore:
    """A fully written token store in `folder`: a shared path, or a URI for HDFS, S3 or another PyArrow file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        filesystem, root = _resolve_filesystem(folder)
        with filesystem.open_input_file(f"{root}/manifest.json") as file:
            self.manifest = json.loads(file.read())
        with filesystem.open_input_file(f"{root}/dictionary.zstd") as file:
            self.dictionary = file.read()
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary in {folder} is not the one that its manifest names"
            )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: str,
        end_id: int,
        dictionary_bytes: int = 112 << 10,
        sample_documents: int = 2_000,
        level: int = 3,
    ) -> "TokenStore":
        """Encode each text without truncation, append `end_id`, and write a new store to `folder`.

        The dictionary is trained on spans of up to 8,192 characters from at most `sample_documents` texts; the
        manifest records whether there was enough data to train it. A null or empty text is stored as just the end id.
        Duplicate rows are retained, rows with the same id are ordered by text hash, and null ids come last.
        """
        spark, (filesystem, root) = docs.sparkSession, _resolve_filesystem(folder)
        if filesystem.get_file_info(f"{root}/shards").type != FileType.NotFound:
            raise FileExistsError(f"{folder} already holds a token store")
        definition = read_tokenizer_json(tokenizer)
        texts = select_keyed_texts(docs)
        max_token_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
        manifest = {
            "id_bytes": 2 if max_token_id < 1 << 16 else 4,
            "end_id": end_id,
            "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        }
        samples = _serialise_tokens(
            library_encoder(definition),
            _sample_text_spans(texts, sample_documents),
            manifest,
        )
        dictionary, manifest["dictionary_trained"] = _train_dictionary(
            samples, dictionary_bytes, level
        )
        manifest["dictionary_sha256"] = hashlib.sha256(dictionary).hexdigest()

        limit_arrow_batch_size(spark)
        filesystem.create_dir(f"{root}/shards")
        writer = _make_shard_writer(
            folder,
            manifest,
            dictionary,
            level,
            broadcast_worker_resource(spark, library_encoder, definition),
        )
        sorted_texts = (
            texts.repartitionByRange(*ROW_KEY_COLUMNS)
            .sortWithinPartitions(*ROW_KEY_COLUMNS)
            .select("doc_id", "text")
        )
        sorted_texts.mapInArrow(writer, INDEX_SCHEMA).write.parquet(f"{folder}/index")
        _compute_shard_starts(
            spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
        ).write.parquet(f"{folder}/starts")
        for file_name, content in (
            ("dictionary.zstd", dictionary),
            ("manifest.json", json.dumps(manifest).encode()),
        ):
            with filesystem.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as file:
                file.write(content)
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return the index with a `start` column: the number of ids in all preceding documents.

        Index files are sorted, so a filter on `doc_id` can skip row groups. Only one row per shard is broadcast.
        """
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shard_starts = self.spark.read.schema(SHARD_START_SCHEMA).parquet(
            f"{self.folder}/starts"
        )
        return index.join(F.broadcast(shard_starts), "shard").withColumn(
            "start", F.col("start") + F.col("start_in_shard")
        )

    def read(self, condition: Column | None = None, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start` and `token_ids` for documents whose index rows match `condition`, reading only their frames.

        With `packed`, the ids are a single binary value of little-endian 32-bit integers instead of an array.
        """
        folder = self.folder
        dictionary = self.dictionary
        manifest = self.manifest

        def read_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                for rows in iter_batch_slices(
                    batch, ID_BYTES * batch["n_tokens"].to_numpy()
                ):
                    documents = list(
                        map(
                            decompressor.decompress,
                            _read_frames(folder, _build_header(manifest), rows),
                        )
                    )
                    ids = np.frombuffer(
                        b"".join(documents), f"<u{manifest['id_bytes']}"
                    ).astype("<i4")
                    offsets = counts_to_offsets(
                        [
                            len(document) // manifest["id_bytes"]
                            for document in documents
                        ]
                    )
                    token_ids = (
                        build_string_array(ids, ID_BYTES * offsets).view(pa.binary())
                        if packed
                        else build_list_array(ids, offsets)
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "start": rows["start"],
                            "token_ids": token_ids,
                        }
                    )

        index = self.index() if condition is None else self.index().where(condition)
        return index.mapInArrow(
            read_documents,
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
        )
