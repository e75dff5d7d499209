"""Encode documents to BPE token ids and decode them back to text. Neither operation requires a shuffle."""

import json
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from siftwork.llm.arrays import (
    flatten_list_array,
    build_list_array,
    map_text_batches,
    broadcast_worker_resource,
    iter_batch_slices,
)
from siftwork.llm.documents import select_keyed_texts
from siftwork.llm.merges import MergeTable
from siftwork.llm.tokenizing import (
    ID_BYTES,
    TextEncoder,
    has_plain_added_tokens,
    load_tokenizer,
    read_tokenizer_json,
    get_stage_steps,
)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    if (
        model["type"] != "BPE"
        or unsupported_options
        or not has_plain_added_tokens(config)
    ):
        raise ValueError(
            "expected a plain BPE model whose added tokens are matched literally"
        )
    is_byte_level = any(
        step["type"] == "ByteLevel" for step in get_stage_steps(config["pre_tokenizer"])
    )
    if not is_byte_level or not set(ByteLevel.alphabet()) <= set(model["vocab"]):
        raise ValueError("expected a byte-level vocabulary, which can spell every text")


class _WorkerCodec:
    """Per-worker codec state. The `tokenizers` library normalises and pre-tokenises; `MergeTable` encodes the words."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        model = config["model"]
        vocabulary = tokenizer.get_vocab()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(max(vocabulary.values()) + 1)), pa.string()
        )
        self._decoder = tokenizer.decoder
        self.encode = TextEncoder(tokenizer_json, self._encode_pieces).encode

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words, segments_by_piece = [], []
        for piece in pieces:
            # Segments alternate between plain text and added tokens. Replace each text segment with its word count.
            segments = self._split_at_added(piece)
            for i in range(0, len(segments), 2):
                pre_tokens = self._find_words(self._normalize(segments[i]))
                words.extend([word for word, _ in pre_tokens])
                segments[i] = len(pre_tokens)
            segments_by_piece.append(segments)

        encoded_words = iter(self._merges.encode(words))
        packed_ids = []
        for segments in segments_by_piece:
            ids = array("i")
            for segment in segments:
                if isinstance(segment, str):
                    ids.append(self._added[segment])
                else:
                    for _ in range(segment):
                        ids.fromlist(next(encoded_words))
            packed_ids.append(ids.tobytes())
        return packed_ids

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_list_array(token_ids)
        tokens = build_list_array(self._spellings.take(ids), offsets)
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row.tolist()) for row in tokens.to_numpy(False)],
            pa.string(),
        )


class BpeCodec:
    """Byte-level BPE codec that matches the output of the `tokenizers` library, without truncation or padding.

    No special tokens are added, but any that appear in the text are encoded as special tokens and preserved when
    decoding. Rows are processed independently, so duplicates are retained. Null text encodes to no tokens, and
    null ids decode to an empty string.
    """

    def __init__(self, spark: SparkSession, tokenizer: str):
        tokenizer_json = read_tokenizer_json(tokenizer)
        _validate_tokenizer_config(json.loads(tokenizer_json))
        self._coder = broadcast_worker_resource(spark, _WorkerCodec, tokenizer_json)

    def encode(self, docs_df: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return `doc_id` and `token_ids`. If `with_decoded` is set, also compute `decoded` in the same pass."""
        get_codec = self._coder

        def encode_batch(columns: dict) -> dict:
            token_ids = get_codec().encode(columns["text"])
            return {
                **columns,
                "token_ids": token_ids,
                "decoded": get_codec().decode(token_ids) if with_decoded else None,
            }

        schema = "doc_id long, token_ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return map_text_batches(
            select_keyed_texts(docs_df).select("doc_id", "text"), encode_batch, schema
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode the `token_ids` column, returning `doc_id` and `decoded`. Out-of-vocabulary ids raise an error."""
        get_codec = self._coder

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_bytes = (
                    ID_BYTES
                    * pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
                )
                for chunk in iter_batch_slices(batch, row_bytes):
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "decoded": get_codec().decode(chunk["token_ids"]),
                        }
                    )

        token_ids_df = encoded_df.select(encoded_df["doc_id"].cast("long"), "token_ids")
        return token_ids_df.mapInArrow(decode_batches, "doc_id long, decoded string")
