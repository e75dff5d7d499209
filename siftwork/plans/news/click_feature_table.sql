WITH lines AS (
    SELECT line_id, string_split(regexp_replace(raw_line, '[^A-Za-z0-9 |+:.-]', '', 'g'), '|') AS fields
    FROM source_lines
    WHERE feed = 'article_file'
), articles AS (
    SELECT line_id, TRY_CAST(trim(fields[1]) AS BIGINT) AS item_id, fields[2] AS title,
           coalesce(array_to_string(fields[3:-2], ' '), '') AS description, fields[-1] AS timestamp_creation,
           TRY_CAST(
               regexp_extract(fields[-1], '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d)(\+5:30)?$', 1)
               AS TIMESTAMP
           ) AS created_at
    FROM lines
    WHERE len(fields) >= 2 AND regexp_full_match(trim(fields[1]), '[+-]?[0-9]+') AND item_id IS NOT NULL
), combined AS (
    SELECT *, CASE WHEN click IN (1, 2) THEN 'train' ELSE 'test' END AS dataset
    FROM impression_items
    LEFT JOIN (SELECT *, true AS has_impression FROM impressions) USING (impression_id)
    LEFT JOIN article_terms USING (item_id)
    LEFT JOIN articles USING (item_id)
    WHERE dataset = 'test' OR (has_impression AND row_id IS NOT NULL AND line_id IS NOT NULL)
), parsed AS (
    SELECT *, created_at AS made,
           TRY_CAST(
               regexp_extract(timestamp_impression, '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d)(\+5:30)?$', 1)
               AS TIMESTAMP
           ) AS shown,
           TRY_CAST(string_split(keywords_score, ',') AS DOUBLE[]) AS keyword_scores,
           TRY_CAST(string_split(concepts_score, ',') AS DOUBLE[]) AS concept_scores
    FROM combined
)
SELECT dataset, impression_id, item_id, click,
       CASE WHEN made IS NOT NULL
            THEN [isodow(made) - 1, day(made), month(made), hour(made), minute(made), second(made)]::INTEGER[]
       END AS created_parts,
       CASE WHEN shown IS NOT NULL
            THEN [isodow(shown) - 1, day(shown), hour(shown), minute(shown), second(shown)]::INTEGER[]
       END AS shown_parts,
       date_diff('second', made, shown) AS age_seconds,
       CASE WHEN adunit_id IS NOT NULL
            THEN dense_rank() OVER (ORDER BY adunit_id NULLS LAST) - 1 END::INTEGER AS adunit_code,
       coalesce(len(keyword_scores), 0)::INTEGER AS n_keywords,
       coalesce(len(concept_scores), 0)::INTEGER AS n_concepts,
       list_avg([score FOR score IN keyword_scores IF isfinite(score)]) AS avg_keywords_score,
       list_avg([score FOR score IN concept_scores IF isfinite(score)]) AS avg_concepts_score,
       coalesce(len(string_split(title, ' ')), 0)::INTEGER AS title_words,
       [coalesce(len(string_split(string_split(uvh, 'S')[i], ',')), 0) FOR i IN [1, 2, 3]]::INTEGER[]
           AS history_counts
FROM parsed
