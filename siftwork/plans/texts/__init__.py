"""Feature extraction and sentiment, authorship and toxicity models for labelled texts."""

from siftwork.plans.texts.features import (
    passage_lsa,
    pool_text_vectors,
    text_context_tags,
    text_embedding_matrix,
    text_style_features,
    text_subword_vectors,
    text_tag_counts,
    text_term_counts,
    text_tfidf,
    text_token_sequences,
    text_word_list_counts,
    text_word_vectors,
)
from siftwork.plans.texts.ingest import load_text_csv
from siftwork.plans.texts.toxicity import predict_toxicity
from siftwork.plans.texts.tweets import (
    tweet_adaptive_search,
    tweet_polarity_cutoff,
    tweet_sentiment_prediction,
)

__all__ = [
    "load_text_csv",
    "passage_lsa",
    "pool_text_vectors",
    "predict_toxicity",
    "text_context_tags",
    "text_embedding_matrix",
    "text_style_features",
    "text_subword_vectors",
    "text_tag_counts",
    "text_term_counts",
    "text_tfidf",
    "text_token_sequences",
    "text_word_list_counts",
    "text_word_vectors",
    "tweet_adaptive_search",
    "tweet_polarity_cutoff",
    "tweet_sentiment_prediction",
]
