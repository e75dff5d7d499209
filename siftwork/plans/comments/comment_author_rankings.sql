WITH texts AS (
    SELECT DISTINCT comment_id, regexp_extract_all(lower(body), '[\p{L}\p{N}_]+') AS words FROM forum_comments
), occurrences AS (
    SELECT comment_id, unnest(words) AS word, unnest(list_prepend('', words)) AS previous FROM texts
), opinions AS (
    SELECT comment_id,
           avg(polarity * CASE WHEN previous IN ('not', 'no', 'never') THEN -0.5 ELSE 1 END) AS sentiment,
           avg(subjectivity) AS subjectivity
    FROM occurrences JOIN lexicon USING (word)
    WHERE isfinite(polarity) AND isfinite(subjectivity)
    GROUP BY comment_id
), scored AS (
    SELECT comment_id, author, score,
           CASE WHEN created_utc BETWEEN 0 AND 253402300799
                THEN DATE '1970-01-01' + (created_utc // 86400)::INTEGER END AS created_date,
           coalesce(sentiment, 0) AS sentiment, coalesce(subjectivity, 0) AS subjectivity
    FROM forum_comments LEFT JOIN opinions USING (comment_id)
), means AS (
    SELECT author, unnest(['score', 'sentiment', 'subjectivity']) AS measure,
           unnest([avg(score), avg(sentiment), avg(subjectivity)]) AS mean_value
    FROM scored
    GROUP BY author
)
SELECT measure, side,
       row_number() OVER (
           PARTITION BY measure, side ORDER BY direction * round(mean_value, 9), author NULLS FIRST
       )::INTEGER AS place,
       author, mean_value
FROM means, (VALUES ('top', -1), ('bottom', 1)) AS sides(side, direction)
WHERE mean_value IS NOT NULL
QUALIFY place <= 20
