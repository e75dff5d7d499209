WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * REPLACE (controversiality::VARCHAR AS controversiality) FROM forum_comments)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            controversiality, edited, author_flair_css_class, author_flair_text, link_id, parent_id
        )
    )
    GROUP BY ALL
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value NULLS FIRST)::INTEGER AS place,
       value, n
FROM counted
QUALIFY place <= 100
