WITH texts AS (
    SELECT DISTINCT text_id, regexp_extract_all(lower(body), '[\p{L}\p{N}_]+') AS words FROM labelled_texts
), occurrences AS (
    SELECT text_id, unnest(words) AS word, unnest(list_prepend('', words)) AS previous FROM texts
), opinions AS (
    SELECT text_id,
           avg(polarity * CASE WHEN previous IN ('not', 'no', 'never') THEN -0.5 ELSE 1 END) AS sentiment,
           avg(subjectivity) AS subjectivity
    FROM occurrences JOIN lexicon USING (word)
    WHERE isfinite(polarity) AND isfinite(subjectivity)
    GROUP BY text_id
), scores AS (
    SELECT round(-coalesce(sentiment, 0), 9) AS score, sum(sentiment_label) AS p, sum(1 - sentiment_label) AS n
    FROM labelled_texts LEFT JOIN opinions USING (text_id)
    WHERE corpus = 'tweet' AND sentiment_label IN (0, 1)
    GROUP BY score
), curve AS (
    SELECT *, sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp,
           sum(p) OVER () AS positives, sum(n) OVER () AS negatives
    FROM scores
), balanced AS (
    SELECT score AS cutoff, tp / positives AS tpr, fp / negatives AS fpr
    FROM curve
    WHERE positives > 0 AND negatives > 0
    ORDER BY abs(tp * negatives - (negatives - fp) * positives), score DESC
    LIMIT 1
), area AS (
    SELECT coalesce(sum(p), 0)::BIGINT AS n_positive, coalesce(sum(n), 0)::BIGINT AS n_negative,
           sum(p * (negatives - fp + n / 2)) / nullif(n_positive * n_negative, 0) AS auc, 2 * auc - 1 AS gini
    FROM curve
)
SELECT * FROM area LEFT JOIN balanced ON true
