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
)
SELECT * FROM articles
