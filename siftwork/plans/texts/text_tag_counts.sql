WITH counted AS (
    SELECT text_id, pos_tag, count(*) AS n
    FROM (SELECT text_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word FROM labelled_texts)
    JOIN lexicon USING (word)
    GROUP BY ALL
), cells AS (
    SELECT text_id, pos_tag FROM labelled_texts, (SELECT DISTINCT pos_tag FROM lexicon WHERE pos_tag IS NOT NULL)
)
SELECT text_id, pos_tag, coalesce(n, 0)::INTEGER AS n FROM cells LEFT JOIN counted USING (text_id, pos_tag)
