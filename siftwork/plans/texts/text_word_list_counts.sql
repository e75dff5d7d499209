WITH plain AS (
    SELECT text_id,
           count(*) FILTER (list_contains(word_lists, 'us')) AS n_us,
           count(*) FILTER (list_contains(word_lists, 'gb')) AS n_gb,
           count(*) FILTER (list_contains(word_lists, 'english') IS NOT TRUE) AS n_non_english,
           count(DISTINCT word) FILTER (list_contains(word_lists, 'stop')) AS n_stop
    FROM (SELECT text_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word FROM labelled_texts)
    LEFT JOIN lexicon USING (word)
    GROUP BY text_id
), bare AS (
    SELECT text_id, regexp_replace(lower(body), '[^\p{L}\p{N}\p{Z}[:space:]]', '', 'g') AS text FROM labelled_texts
), opinions AS (
    SELECT text_id,
           count(DISTINCT word) FILTER (list_contains(word_lists, 'positive')) AS n_positive,
           count(DISTINCT word) FILTER (list_contains(word_lists, 'negative')) AS n_negative
    FROM (SELECT text_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word FROM bare)
    JOIN lexicon USING (word)
    GROUP BY text_id
)
SELECT text_id, coalesce(COLUMNS('^n_.*'), 0)::INTEGER AS "\0"
FROM labelled_texts LEFT JOIN plain USING (text_id) LEFT JOIN opinions USING (text_id)
