WITH talk AS (
    SELECT text_id, regexp_extract_all(lower(coalesce(body, '')), '[\p{L}\p{N}_]+') AS words
    FROM labelled_texts
    WHERE corpus = 'talk'
), occurrences AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM talk
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS token_id FROM occurrences GROUP BY word
), vectors AS (
    SELECT word, TRY_CAST(regexp_extract_all(vector_text, '[^ ]+') AS DOUBLE[]) AS numbers
    FROM lexicon
    WHERE len(numbers) = 40 AND len([x FOR x IN numbers IF isfinite(x)]) = 40
)
SELECT token_id, word, numbers IS NOT NULL AS known, coalesce(numbers, repeat([0::DOUBLE], 40)) AS vector
FROM (SELECT * FROM vocabulary UNION ALL SELECT NULL, 0) LEFT JOIN vectors USING (word)
