WITH occurrences AS (
    SELECT text_id, corpus, count(*) OVER (PARTITION BY corpus) AS n_texts,
           unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term
    FROM labelled_texts
), counted AS (
    SELECT text_id, term, corpus, n_texts, count(*) AS n, count(*) OVER (PARTITION BY corpus, term) AS doc_freq
    FROM occurrences
    GROUP BY text_id, term, corpus, n_texts
), weighted AS (
    SELECT *, (1 + ln(n)) * (1 + ln(n_texts / doc_freq)) AS raw FROM counted WHERE 100 * doc_freq >= n_texts
)
SELECT text_id, term, corpus, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text_id)) AS weight FROM weighted
