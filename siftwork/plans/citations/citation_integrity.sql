WITH training AS (
    SELECT * FROM papers WHERE ref_list IS NOT NULL
), edges AS (
    SELECT DISTINCT pmid, TRY_CAST(unnest(regexp_extract_all(ref_list, '[0-9]+')) AS BIGINT) AS cited_id
    FROM training
)
SELECT edges.pmid, cited_id, CASE WHEN cited.pmid IS NULL THEN 'unknown' ELSE 'other_set' END AS problem
FROM edges
JOIN training AS citing USING (pmid)
LEFT JOIN training AS cited ON cited.pmid = cited_id
WHERE cited_id IS NOT NULL AND (citing.paper_set = cited.paper_set) IS NOT TRUE
