WITH occurrences AS (
    SELECT text_id, corpus, count(*) OVER (PARTITION BY corpus) AS n_texts,
           unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term
    FROM labelled_texts
), counted AS (
    SELECT text_id, term, corpus, n_texts, count(*) AS n, count(*) OVER (PARTITION BY corpus, term) AS doc_freq
    FROM occurrences
    GROUP BY text_id, term, corpus, n_texts
)
SELECT text_id, term, corpus, n, doc_freq
FROM counted
WHERE doc_freq BETWEEN 2 AND 0.95 * n_texts
  AND term NOT IN (SELECT word FROM lexicon WHERE list_contains(word_lists, 'stop'))
