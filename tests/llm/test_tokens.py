import hashlib
import json
import os
import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from siftwork.llm import jobs, tokenizing
from siftwork.llm.bpe import BpeCodec
from siftwork.llm.merges import MISSING_SENTINEL, MergeTable
from siftwork.llm.token_store import TokenStore
from siftwork.llm.tokenizing import (
    BYTE_BPE,
    WORD_BPE,
    library_encoder,
    read_tokenizer_json,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_rows

# Fragments that exercise tokenizer edge cases; the special tokens are test input.
FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0    　̸́'.,!=<|aZé7ΣİǅÀ文🙂",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        " word ",
        " İz ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
EDGE_CASE_TEXTS = [
    (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)))
    for seed in range(1_500)
]


def reference_tokenize(name, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return token_ids, [
        tokenizer.decode(row, skip_special_tokens=False) for row in token_ids
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_codec_matches_reference_tokenizer_on_edge_cases(spark, name):
    doc_ids, texts = zip(*EDGE_CASE_TEXTS, *EDGE_CASE_DOCUMENTS)
    codec, (token_ids, decoded) = BpeCodec(spark, name), reference_tokenize(name, texts)
    encoded_df = codec.encode(
        create_documents_df(spark, EDGE_CASE_TEXTS + EDGE_CASE_DOCUMENTS)
    )
    assert_rows(encoded_df, zip(doc_ids, token_ids))
    assert_rows(codec.decode(encoded_df), zip(doc_ids, decoded))
    assert codec.decode(codec.encode(create_documents_df(spark, []))).count() == 0
    assert name == WORD_BPE or decoded == [text or "" for text in texts]


def test_round_trip_job_matches_reference_digests(spark, corpus, corpus_dir):
    doc_ids, texts = zip(*corpus)
    ids, decoded = reference_tokenize(WORD_BPE, texts)
    digests = [sha256(" ".join(map(str, row))) for row in ids]
    assert_rows(
        jobs.bpe_round_trip(spark, corpus_dir),
        zip(doc_ids, map(len, ids), digests, map(sha256, decoded)),
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_verification_accepts_candidate_encoding_iff_correct(merge_indices):
    tokens, merges = ["a", "b"], []
    for left, right in merge_indices:
        merge = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(merge) not in tokens:
            tokens.append("".join(merge))
            merges.append(merge)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    table = MergeTable(vocabulary, merges)
    model = BPE(vocabulary, merges)
    words = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    ]
    expected_ids = [[token.id for token in model.tokenize(word)] for word in words]
    assert table.encode(words) == expected_ids

    candidate_ids, word_indices = table.propose(*table.spell(words))
    for word_index, expected in enumerate(expected_ids):
        candidate = candidate_ids[word_indices == word_index]
        verified = table.compatible(
            candidate[:-1], candidate[1:], np.full(len(candidate) - 1, MISSING_SENTINEL)
        ).all()
        assert verified == (candidate.tolist() == expected)


def test_encoder_matches_reference_with_cache_collisions_and_unrecognized_config(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 20_000)
    prefix_config = json.loads(read_tokenizer_json(BYTE_BPE))
    prefix_config["pre_tokenizer"]["add_prefix_space"] = True
    for tokenizer_json in (
        read_tokenizer_json(BYTE_BPE),
        read_tokenizer_json(WORD_BPE),
        json.dumps(prefix_config),
    ):
        encoder, tokenizer = library_encoder(tokenizer_json), Tokenizer.from_str(
            tokenizer_json
        )
        for batch_start in range(0, len(EDGE_CASE_TEXTS), 50):
            texts = [
                text for _, text in EDGE_CASE_TEXTS[batch_start : batch_start + 50]
            ]
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_token_store_job_matches_reference_tokenizer(
    spark, corpus, corpus_dir, tmp_path
):
    doc_ids, texts = zip(*sorted(corpus))
    ids = [np.array([*row, 2], "<u4") for row in reference_tokenize(BYTE_BPE, texts)[0]]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows(jobs.token_store(spark, corpus_dir, tmp_path), expected)

    store = TokenStore(spark, f"{tmp_path}/token_store/v000001")
    short_docs = [row for row in store.index().collect() if row.n_tokens < 300]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    frames = [
        Path(store.folder, "shards", row.file).read_bytes()[row.offset :][: row.length]
        for row in short_docs
    ]
    uncompressed = [
        ids[doc_ids.index(row.doc_id)].astype("<u2").tobytes() for row in short_docs
    ]
    assert list(map(decompressor.decompress, frames)) == uncompressed
    assert sum(map(len, frames)) < 0.95 * sum(
        len(zstandard.compress(document)) for document in uncompressed
    )
    assert (
        store.read(F.col("doc_id") == doc_ids[7]).first().token_ids == ids[7].tolist()
    )


def test_store_orders_edge_case_rows_and_detects_dictionary_mismatch(spark, tmp_path):
    store = TokenStore.write(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        str(tmp_path),
        BYTE_BPE,
        end_id=70_000,
    )
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    assert_rows(
        store.read().drop("start"),
        zip(
            doc_ids, [[*row, 70_000] for row in reference_tokenize(BYTE_BPE, texts)[0]]
        ),
    )
    index = store.index().orderBy("start").collect()
    assert [row.doc_id for row in index] == [*sorted(filter(None, doc_ids)), None, None]
    assert [row.start for row in index] == [
        0,
        *accumulate(row.n_tokens for row in index[:-1]),
    ]

    with pytest.raises(FileExistsError):
        TokenStore.write(
            create_documents_df(spark, []), str(tmp_path), BYTE_BPE, end_id=2
        )
    (tmp_path / "dictionary.zstd").write_bytes(b"made-up damage")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path))


def test_document_lookup_uses_predicate_pushdown_without_shuffle(
    spark, tmp_path, capsys
):
    store = TokenStore.write(
        create_documents_df(spark, [(1, "one text"), (2, "another")]),
        str(tmp_path),
        BYTE_BPE,
        end_id=2,
    )
    store.read(F.col("doc_id") == 2).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,2)" in plan and "Exchange hashpartitioning" not in plan


def test_store_handles_empty_input(spark, tmp_path):
    store = TokenStore.write(
        create_documents_df(spark, []), str(tmp_path), BYTE_BPE, end_id=2
    )
    assert store.read().count() == 0 and not store.manifest["dictionary_trained"]


def test_store_trains_dictionary_with_only_long_texts_and_relative_path(
    spark, corpus, tmp_path
):
    rows = [
        (doc_id, " ".join(text for _, text in corpus[doc_id::50]))
        for doc_id in range(50)
    ]
    store = TokenStore.write(
        create_documents_df(spark, rows), os.path.relpath(tmp_path), BYTE_BPE, end_id=2
    )
    assert (
        store.manifest["dictionary_trained"]
        and len(store.dictionary) > 50_000
        and store.read().count() == 50
    )
