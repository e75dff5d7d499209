from collections import Counter
from difflib import SequenceMatcher

import numpy as np

from siftwork.functions.stemming import porter_stem
from siftwork.plans import citations
from siftwork.plans.citations.similarity import COMPARED_FIELDS, TEXT_FIELDS
from siftwork.sources.csv_output import write_csv
from siftwork.sources.tables import read_table
from tests import plain
from tests.support import (
    assert_rows,
    auc,
    read_latest_export,
    to_pandas_df,
    read_rows,
    collect_tuples,
    write_tables,
)


def get_earlier_papers(paper, papers):
    dated = [
        other
        for other in papers
        if None not in (other["paper_set"], other["pub_date"], paper["pub_date"])
    ]
    return [
        o
        for o in dated
        if o["paper_set"] == paper["paper_set"] and o["pub_date"] < paper["pub_date"]
    ]


def reference_stems(data_dir):
    stop_words = {
        entry["word"]
        for entry in read_rows(data_dir, "lexicon")
        if "stop" in entry["word_lists"]
    }
    return {
        paper["pmid"]: [
            " ".join(
                porter_stem(word)
                for word in plain.words(paper[column])
                if word not in stop_words
            )
            for column in TEXT_FIELDS.values()
        ]
        for paper in read_rows(data_dir, "papers")
    }


def test_stems(spark, data_dir, any_size):
    expected = [(pmid, *texts) for pmid, texts in reference_stems(data_dir).items()]
    assert_rows(citations.paper_text_stems(spark, data_dir), expected)


def test_title_scores(spark, data_dir):
    papers = read_rows(data_dir, "papers")
    expected = []
    for paper in papers:
        for other in get_earlier_papers(paper, papers):
            a, b = (
                " ".join(plain.words(record["article_title"]))
                for record in (paper, other)
            )
            scorers = (
                plain.ratio,
                plain.partial_ratio,
                plain.sort_ratio,
                plain.set_ratio,
            )
            expected.append(
                (paper["pmid"], other["pmid"], *[scorer(a, b) for scorer in scorers])
            )
    assert_rows(citations.title_similarity_scores(spark, data_dir), expected)


def test_pair_features_on_full_texts(spark, small_dir, tmp_path):
    result = citations.citation_pair_features(spark, small_dir, tmp_path)
    texts = reference_stems(small_dir)
    keys = ["pmid", "other_pmid", "label"]
    assert_rows(
        result.select(keys),
        collect_tuples(citations.citation_pair_labels(spark, small_dir).select(keys)),
    )
    for row in result.collect():
        for field, a, b in zip(TEXT_FIELDS, texts[row.pmid], texts[row.other_pmid]):
            exact_scores = [
                row[f"{field}_{metric}"] for metric in ("plain", "sort", "set")
            ]
            assert exact_scores == [
                plain.ratio(a, b),
                plain.sort_ratio(a, b),
                plain.set_ratio(a, b),
            ]
            match_length = (
                SequenceMatcher(None, a, b, autojunk=False).find_longest_match().size
            )
            upper_bound = (
                plain.partial_ratio(a, b) if field == "title" or not (a and b) else 100
            )
            assert (
                100 * match_length // max(min(len(a), len(b)), 1)
                <= row[f"{field}_partial"]
                <= upper_bound
            )
    assert {"shared_authors", "date_diff", *result.columns} == set(
        read_latest_export(tmp_path, "pair_features").columns
    )


def test_cosine_similarity_on_full_texts(spark, data_dir):
    papers = read_rows(data_dir, "papers")
    embeddings = plain.parse_lexicon_vectors(read_rows(data_dir, "lexicon"))
    texts = {
        p["pmid"]: [
            word for column in TEXT_FIELDS.values() for word in plain.words(p[column])
        ]
        for p in papers
    }
    doc_freq = Counter(
        word for tokens in texts.values() for word in set(tokens) if len(word) > 1
    )
    vocabulary = [
        term for term, count in doc_freq.items() if 100 * count >= len(papers)
    ]
    idf = 1 + np.log([len(papers) / doc_freq[term] for term in vocabulary])

    def vectorize(tokens):
        counts = Counter(tokens)
        tfidf = idf * [
            1 + np.log(counts[term]) if term in counts else 0 for term in vocabulary
        ]
        pooled = sum(
            (embeddings[word] for word in tokens if word in embeddings), np.zeros(40)
        )
        return [vector / (np.linalg.norm(vector) or 1) for vector in (tfidf, pooled)]

    paper_vectors = {pmid: vectorize(tokens) for pmid, tokens in texts.items()}
    pairs = collect_tuples(citations.citation_pair_labels(spark, data_dir))
    expected = [
        (a, b, label, *map(np.dot, paper_vectors[a], paper_vectors[b]))
        for a, b, label, *_ in pairs
    ]
    assert_rows(citations.citation_cosine_scores(spark, data_dir), expected)


def reference_recommendations(data_dir):
    def score(a, b):
        return sum(
            plain.ratio((a[field] or "").lower(), (b[field] or "").lower())
            for field in COMPARED_FIELDS
        )

    papers = [
        paper for paper in read_rows(data_dir, "papers") if paper["ref_list"] is None
    ]
    for paper in papers:
        scores = sorted(
            (score(paper, other), other["pmid"])
            for other in get_earlier_papers(paper, papers)
        )
        threshold = np.quantile([value for value, _ in scores] or [0], 0.99)
        yield paper["pmid"], len(scores), [
            pmid for value, pmid in scores if value > threshold
        ]


def test_recommendations_exceed_quantile_threshold(spark, data_dir, tmp_path):
    expected = list(reference_recommendations(data_dir))
    write_csv(read_table(spark, data_dir, "papers"), str(tmp_path / "papers"), sep="\t")
    assert_rows(
        citations.recommend_citations(
            spark, str(tmp_path / "papers"), tmp_path / "out"
        ),
        expected,
    )
    ref_lists = (
        read_latest_export(tmp_path / "out", "submission")
        .set_index("pmid")
        .ref_list.to_dict()
    )
    assert ref_lists == {
        pmid: str([str(other) for other in cited]) for pmid, _, cited in expected
    }


def test_link_classifier_splits_by_citing_paper_and_predicts_links(
    spark, large_dir, tmp_path
):
    result = to_pandas_df(
        citations.citation_link_classifier(spark, large_dir, tmp_path)
    )
    splits = result.groupby("pmid").subset.agg(["nunique", "first"])
    assert (splits["nunique"] == 1).all()
    assert (result.label.isna() == (result.subset == "test")).all()
    assert (splits["first"] == "train").sum() == (
        splits["first"] != "test"
    ).sum() * 4 // 5
    validation = result[result.subset == "valid"]
    assert auc(validation.label, validation.probability) >= 0.65
    assert len(read_latest_export(tmp_path, "submission")) == sum(
        p["ref_list"] is None for p in read_rows(large_dir, "papers")
    )
    assert (read_latest_export(tmp_path, "validation").f1 > 0).all()


def test_link_classifier_predicts_half_probability_without_both_classes(
    spark, small_dir, tmp_path
):
    papers = [{**paper, "ref_list": "[]"} for paper in read_rows(small_dir, "papers")]
    result = citations.citation_link_classifier(
        spark, write_tables(tmp_path, papers=papers, lexicon=[])
    )
    assert set(to_pandas_df(result).probability) == {0.5}
