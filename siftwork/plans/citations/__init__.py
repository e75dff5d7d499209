"""Research paper jobs: reference list analysis, paper similarity and citation prediction."""

from siftwork.plans.citations.classifier import citation_link_classifier
from siftwork.plans.citations.pairs import (
    citation_integrity,
    citation_list_lengths,
    citation_pair_labels,
)
from siftwork.plans.citations.similarity import (
    citation_cosine_scores,
    citation_pair_features,
    paper_text_stems,
    recommend_citations,
    title_similarity_scores,
)

__all__ = [
    "citation_cosine_scores",
    "citation_integrity",
    "citation_link_classifier",
    "citation_list_lengths",
    "citation_pair_features",
    "citation_pair_labels",
    "paper_text_stems",
    "recommend_citations",
    "title_similarity_scores",
]
