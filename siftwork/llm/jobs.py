"""Jobs that run each operator over the full `documents` or `embeddings` table in `data_dir`."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.bpe import BpeCodec
from siftwork.llm.centroids import cluster_vectors, init_centroids
from siftwork.llm.decontamination import contamination_report
from siftwork.llm.documents import select_keyed_texts, read_corpus
from siftwork.llm.exact_dedup import exact_duplicates
from siftwork.llm.near_dedup import near_duplicates
from siftwork.llm.negatives import mine_hard_negatives
from siftwork.llm.pii import replace_personal_data
from siftwork.llm.quality import QualityModel
from siftwork.llm.sharding import assign_shards
from siftwork.llm.substring_dedup import remove_repeats
from siftwork.llm.token_ledger import TokenLedger
from siftwork.llm.token_store import TokenStore
from siftwork.llm.tokenizing import BYTE_BPE, ID_BYTES, WORD_BPE
from siftwork.llm.toxicity import ToxicityModel
from siftwork.llm.vectors import quantize_embeddings
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Workspace

RECORD_HEADER_BYTES = 16
# The size bucket is the only metadata feature in the quality jobs, so source and language names cannot bias scores.
SIZE_BUCKET_EXPR = "floor(log2(1 + coalesce(octet_length(text), 0)))"
SURROGATE_KEY_SETTING = "spark.siftwork.surrogates.secret"
PUBLIC_SURROGATE_KEY = "public"

log = logging.getLogger(__name__)


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove repeated passages of at least `window` words; return word counts and a digest of the remaining text."""
    deduped_df = remove_repeats(read_corpus(spark, data_dir), window)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = BYTE_BPE,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents' token ids to a compressed store, then read them back and summarize each document.

    Writes `token_store`. Returns each document's `start` offset in the token stream, its token count including
    the end id, and the CRC-32 of its ids encoded as little-endian 32-bit integers.
    """
    docs = read_corpus(spark, data_dir)
    store_dir = Workspace(spark, out_dir).write(
        "token_store", lambda path: TokenStore.write(docs, path, tokenizer, end_id)
    )
    stored_df = TokenStore(spark, store_dir).read(packed=True)
    n_tokens = (F.length("token_ids") / ID_BYTES).cast("long")
    return stored_df.select(
        "doc_id",
        "start",
        n_tokens.alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical apart from whitespace, and identify the document to keep in each group."""
    duplicates_df = exact_duplicates(read_corpus(spark, data_dir))
    digest = F.lower(F.hex("content_sha256")).alias("text_sha256")
    return duplicates_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def ring_sharding(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards to within one row.

    `law` names this balancing guarantee. `grown_shard` is null because bounded-load assignment also depends on the
    other rows. `size` is the text's UTF-8 byte length plus 16, and `text_crc32` is the checksum of those bytes;
    for a null text they are 16 and 0.
    """
    records_df = select_keyed_texts(read_corpus(spark, data_dir)).select(
        "doc_id",
        "text_hash",
        (F.octet_length("text").cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    balance_policy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(records_df, "text_hash", shards)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_policy, "shard", "slot", grown_shard
    )


def near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Give every document its class of near duplicates, and mark the one that stays of each class.

    Rows that repeat both the id and the text of that document are marked with it.
    """
    return near_duplicates(read_corpus(spark, data_dir), threshold, shingle_words).drop(
        "text_hash"
    )


def decontamination(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Report whether each document contains an item from the `benchmark` table."""
    docs = read_corpus(spark, data_dir)
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return contamination_report(
        docs, benchmark_df, threshold=threshold, shingle_words=shingle_words
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in every document by consistent surrogates.

    The key is the setting `spark.siftwork.surrogates.secret`. Without it a public key is used, which lets anyone
    confirm a guess of an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    if key == PUBLIC_SURROGATE_KEY:
        log.warning(
            "%s is not set, so surrogates are made with a public key",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(read_corpus(spark, data_dir), key)


def protect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in every document, keyed by the required setting `spark.siftwork.surrogates.secret`."""
    if spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY) in (
        "",
        PUBLIC_SURROGATE_KEY,
    ):
        raise ValueError(f"set {SURROGATE_KEY_SETTING} to a secret key")
    return pii_surrogates(spark, data_dir)


def held_out() -> Column:
    """Return a predicate that selects the third of the document ids held out for model evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_corpus(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _scores_to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_quality_model(spark: SparkSession, data_dir: str, **options) -> QualityModel:
    """Train a model on the `quality` column of the `labels` table, excluding held-out documents."""
    labels_df = _read_training_labels(spark, data_dir, "quality")
    return QualityModel.fit(
        read_corpus(spark, data_dir), labels_df, metadata=[SIZE_BUCKET_EXPR], **options
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_train_rows: int = 10_000,
    max_train_entries: int = 10_000_000,
) -> DataFrame:
    """Train a quality classifier on a sample of the labelled documents and score every document.

    The sample has at most `max_train_rows` documents, whose distinct word counts sum to at most `max_train_entries`.
    """
    model = fit_quality_model(
        spark,
        data_dir,
        max_train_rows=max_train_rows,
        max_train_entries=max_train_entries,
    )
    return _scores_to_predictions(model.score(read_corpus(spark, data_dir)), 0.5)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    max_entries: int = 100_000,
) -> DataFrame:
    """Fit a weighted lexicon on the `toxic` labels that are not held out, and score every document with it."""
    docs = read_corpus(spark, data_dir)
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic"), max_entries=max_entries
    )
    return _scores_to_predictions(model.score(docs), threshold)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    batch_id: str,
    out_dir: str | None = None,
    tokenizers: str = f"{BYTE_BPE},{WORD_BPE}",
) -> DataFrame:
    """Incrementally update the token totals in `out_dir`, recounting only the documents that changed.

    `tokenizers` is a comma-separated list of files. Rerunning an already committed `batch_id` is a no-op.
    """
    ledger = TokenLedger(spark, out_dir, tokenizers.split(","))
    ledger.sync(batch_id, read_corpus(spark, data_dir))
    return ledger.totals()


def encode_with_digests(docs: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 digests of the stringified ids and decoded text."""
    encoded_df = BpeCodec(docs.sparkSession, tokenizer).encode(docs, with_decoded=True)
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """BPE-encode and decode each document; return the token count and digests of the ids and the decoded text."""
    return encode_with_digests(read_corpus(spark, data_dir), tokenizer).drop(
        "token_ids"
    )


def training_triplets(
    embeddings: DataFrame, anchor_every: int = 50, scale: int = 256
) -> DataFrame:
    """Mine five positives, each with three hard negatives, for rows whose id is divisible by `anchor_every`."""
    return mine_hard_negatives(
        quantize_embeddings(embeddings, scale, "label"),
        F.col("vec_id") % anchor_every == 0,
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50, scale: int = 256
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from all labelled embeddings."""
    return training_triplets(
        read_corpus(spark, data_dir, "embeddings"), anchor_every, scale
    )


def centroid_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1_024,
    seed: int = 3,
) -> DataFrame:
    """Run exact k-means on all embeddings of length `dimensions` that have no null or non-finite components.

    Returns each embedding's `cluster` and squared `distance`, the per-cluster and total inertia, and the
    SHA-256 of its centroid formatted as a comma-separated list.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings").where(
        F.array_size("embedding") == dimensions
    )
    vectors = quantize_embeddings(embeddings, scale)
    centroids, assignments_df = cluster_vectors(
        vectors, init_centroids(vectors, clusters, seed), rounds
    )
    inertias = dict(assignments_df.groupBy("cluster").sum("distance").collect())
    stats_rows = [
        (
            cluster_id,
            inertia,
            sum(inertias.values()),
            ",".join(map(str, centroids[cluster_id])),
        )
        for cluster_id, inertia in inertias.items()
    ]
    stats_df = create_small_df(
        spark,
        stats_rows,
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    joined_df = assignments_df.join(F.broadcast(stats_df), "cluster")
    digest = F.sha2("centroid", 256)
    return joined_df.select(
        *assignments_df.columns,
        "cluster_inertia",
        "inertia",
        digest.alias("centroid_sha256"),
    )
