WITH talk AS (
    SELECT text_id, regexp_extract_all(lower(coalesce(body, '')), '[\p{L}\p{N}_]+') AS words
    FROM labelled_texts
    WHERE corpus = 'talk'
), occurrences AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM talk
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS token_id FROM occurrences GROUP BY word
), encoded AS (
    SELECT text_id, list(token_id ORDER BY position) AS ids FROM occurrences JOIN vocabulary USING (word) GROUP BY ALL
)
SELECT text_id, len(words)::INTEGER AS n_words, list_concat(repeat([0], 150), ids)[-150:] AS token_ids
FROM talk LEFT JOIN encoded USING (text_id)
