WITH lists AS (
    SELECT 'keyword' AS kind, row_id, string_split(keywords, ',') AS terms, keywords_score AS scores
    FROM article_terms
    UNION ALL
    SELECT 'concept', row_id, string_split(concepts, ','), concepts_score FROM article_terms
), mentions AS (
    SELECT kind, row_id, generate_subscripts(terms, 1) AS position, trim(unnest(terms), ' ') AS term,
           TRY_CAST(unnest(string_split(scores, ',')) AS DOUBLE) AS score
    FROM lists
)
SELECT kind, term, count(*) AS n_mentions,
       last(score ORDER BY row_id, position) FILTER (isfinite(score)) AS weight
FROM mentions
WHERE term <> ''
GROUP BY kind, term
