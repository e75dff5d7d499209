"""Small test corpora. All text is synthetic."""

import math
import random
import re

import pyarrow as pa

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "text_hash",
    "size",
    "kept",
    "score",
    "bucket",
    "node",
    "content",
    "kind",
    "a.b",
)


def generate_text(seed, n_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "one"),
    (-5, "Ünïcödé 文字 🙂 no-break wide \x00 nul"),
    (-6, generate_text("very long", 120_000)),
    (-7, "x" * 70_000),
    (-8, generate_text("repeated row", 60)),
    (-8, generate_text("repeated row", 60)),
    (-9, generate_text("first text of an id", 60)),
    (-9, generate_text("second text of an id", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (`doc_id`, `text`) pairs, with null `lang` and `source` and conflicting extra columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.nulls(len(rows), pa.string()) for name in ("lang", "source")},
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def create_embeddings_df(spark, rows, partitions=3):
    """Create a DataFrame from (`vec_id`, `embedding`, `label`) rows, with conflicting extra columns."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[index] for row in rows], types[name])
        for index, name in enumerate(types)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in ("vector", "cluster", "anchor", "tile")
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def whole_numbers(rows, scale):
    """Quantize embeddings by scaling and flooring, dropping rows with null embeddings or null or non-finite values."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    return [
        (vec_id, [math.floor(scale * x) for x in embedding], label)
        for vec_id, embedding, label in valid_rows
    ]
