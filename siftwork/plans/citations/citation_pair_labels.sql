WITH training AS (
    SELECT * FROM papers WHERE ref_list IS NOT NULL
), edges AS (
    SELECT DISTINCT pmid, TRY_CAST(unnest(regexp_extract_all(ref_list, '[0-9]+')) AS BIGINT) AS cited_id
    FROM training
), candidates AS (
    SELECT pmid, cited_id AS other_pmid, 1 AS label FROM edges WHERE cited_id IN (SELECT pmid FROM training)
    UNION ALL
    SELECT a.pmid, b.pmid, CASE WHEN a.ref_list IS NOT NULL THEN 0 END
    FROM papers AS a JOIN papers AS b USING (paper_set)
    WHERE b.pub_date < a.pub_date AND (a.ref_list IS NULL) = (b.ref_list IS NULL)
), authored AS (
    SELECT pmid, pub_date,
           [nullif(trim(regexp_replace(name, '[^\p{L}\p{N}_]+', ' ', 'g')), '')
            FOR name IN string_split(lower(coalesce(author_str, '')), ',')] AS names
    FROM papers
)
SELECT pairs.*, (a.pub_date - b.pub_date)::INTEGER AS date_diff,
       len(list_distinct(list_intersect(a.names, b.names)))::INTEGER AS shared_authors
FROM (SELECT pmid, other_pmid, max(label) AS label FROM candidates GROUP BY ALL) AS pairs
JOIN authored AS a USING (pmid)
JOIN authored AS b ON b.pmid = other_pmid
