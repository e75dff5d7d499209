"""Fast tokenisation that encodes each distinct word only once.

Most tokenizers never form a token across a word boundary. For those, a batch of texts is split into pieces
without copying, only pieces missing from the worker's cache are tokenised, and Arrow assembles the ids.
"""

import json
import os
import string
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siftwork.llm.arrays import (
    flatten_string_array,
    build_list_array,
    find_run_starts,
    build_string_array,
)
from siftwork.llm.words import hash_bytes, white_space

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
ID_BYTES = 4
WORDS_PER_CALL = 128
CACHE_BYTES, CACHE_SLOTS = 80 << 20, 1 << 23

# Tokenizer settings that are known to process each word independently.
WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

ChunkEncoder = Callable[[list[str]], list[bytes]]


def read_tokenizer_json(tokenizer: str) -> str:
    """Read a tokenizer file's JSON. A bare file name is resolved against the `TOKENIZER_DIR` environment variable."""
    folder = "" if os.path.dirname(tokenizer) else os.environ["TOKENIZER_DIR"]
    return Path(folder, tokenizer).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It is single-threaded, as Spark already runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Return the steps of a normaliser or pre-tokenizer config, omitting settings that only affect offsets."""
    steps = (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


def has_plain_added_tokens(config: dict) -> bool:
    """Check whether all added tokens are matched literally, regardless of the surrounding text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in config["added_tokens"] for option in options
    )


def _get_punctuation_split_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the bytes that may start a piece after a letter, or None if this tokenizer's input cannot be split."""
    added_token_characters = set(
        "".join(token["content"] for token in config["added_tokens"])
    )
    splitter, *remaining_steps = get_stage_steps(config["pre_tokenizer"]) or [None]
    is_splittable = (
        all(step in WORD_NORMALIZERS for step in get_stage_steps(config["normalizer"]))
        and splitter in WORD_PRE_TOKENIZERS
        and all(step == BYTE_LEVEL_PRE_TOKENIZER for step in remaining_steps)
        and has_plain_added_tokens(config)
        and added_token_characters.isdisjoint(string.whitespace)
    )
    return (
        np.isin(
            np.arange(256),
            [
                ord(character)
                for character in set(string.punctuation) - added_token_characters
            ],
        )
        if is_splittable
        else None
    )


class _ByteStringBuffer:
    """An append-only list of byte strings stored in one buffer. Entry 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def size(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_string_array(values)
        self._offsets.frombytes((len(self._data) + offsets[1:]).tobytes())
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class _PieceCache:
    """A cache of token ids by piece, cleared once it exceeds `CACHE_BYTES`.

    Each slot points to the latest entry that hashed to it. Entries are compared in full, so a collision only causes a miss.
    """

    def __init__(self, encode_pieces: ChunkEncoder):
        self._encode_pieces = encode_pieces
        self._clear()

    def _clear(self) -> None:
        self._slots, self._pieces, self._ids = (
            np.zeros(CACHE_SLOTS, np.int32),
            _ByteStringBuffer(),
            _ByteStringBuffer(),
        )

    def encode(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.size() + self._ids.size() > CACHE_BYTES:
            self._clear()
        data, offsets = flatten_string_array(pieces)
        slots = hash_bytes(data, offsets[:-1], np.diff(offsets)).view(np.int64) & (
            CACHE_SLOTS - 1
        )
        entries = self._slots[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._pieces.take(entries), pieces.cast(pa.large_binary()))
        )
        uncached_pieces = pieces.take(miss_indices)
        encoded = self._encode_pieces(
            uncached_pieces.to_numpy(zero_copy_only=False).tolist()
        )
        entries[miss_indices] = self._slots[slots[miss_indices]] = len(
            self._pieces
        ) + np.arange(len(miss_indices))
        self._pieces.extend(uncached_pieces)
        self._ids.extend(pa.array(encoded, pa.large_binary()))
        return self._ids.take(entries)


class TextEncoder:
    """Encodes whole texts with `encode_pieces`, which returns the ids of each string as packed 32-bit integers."""

    def __init__(self, definition: str, encode_pieces: ChunkEncoder):
        self._punctuation = _get_punctuation_split_mask(json.loads(definition))
        self._cache = _PieceCache(encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_string_array(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = build_string_array(data, split_offsets).dictionary_encode()
        packed_ids, byte_offsets = flatten_string_array(
            self._cache.encode(pieces.dictionary).take(pieces.indices)
        )
        return build_list_array(
            packed_ids.view(np.int32),
            byte_offsets[np.searchsorted(split_offsets, text_offsets)] // ID_BYTES,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, where whitespace begins, and between an ASCII letter and punctuation."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._punctuation is not None:
            is_space = white_space(data)
            is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
            space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            after_multibyte = space_starts[data[space_starts - 1] >= 0x80]
            is_split[space_starts] = True
            is_split[
                after_multibyte[np.isin(data[after_multibyte - 2], UNICODE_SPACE_BYTES)]
            ] = False
            after_letter = (
                np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_space[1:]) + 1
            )
            is_split[after_letter[self._punctuation[data[after_letter]]]] = True
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


def library_encoder(definition: str) -> TextEncoder:
    """Build an encoder backed by the `tokenizers` library that matches its output with `add_special_tokens=False`."""
    tokenizer = load_tokenizer(definition)
    is_splittable = _get_punctuation_split_mask(json.loads(definition)) is not None

    def encode_individually(pieces: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def encode_concatenated(words: list[str]) -> list[bytes]:
        # Concatenate the words because the library's per-text overhead is about the cost of encoding one word.
        encoding = tokenizer.encode("".join(words), add_special_tokens=False)
        packed_ids = array("i", encoding.ids).tobytes()
        word_starts = ID_BYTES * find_run_starts(np.array(encoding.word_ids))
        if len(word_starts) != len(words):
            return encode_individually(words)
        return [
            packed_ids[start:end]
            for start, end in pairwise([*word_starts.tolist(), len(packed_ids)])
        ]

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        words = [
            piece
            for piece in pieces
            if is_splittable and piece[0] == " " and piece[1:].isalpha()
        ]
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        ids_by_piece = {
            word: ids
            for batch in batches
            for word, ids in zip(batch, encode_concatenated(batch))
        }
        remaining_pieces = [piece for piece in pieces if piece not in ids_by_piece]
        ids_by_piece.update(
            zip(remaining_pieces, encode_individually(remaining_pieces))
        )
        return [ids_by_piece[piece] for piece in pieces]

    return TextEncoder(definition, encode_pieces)
