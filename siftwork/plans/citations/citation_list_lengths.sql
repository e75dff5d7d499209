SELECT len(regexp_extract_all(ref_list, '[0-9]+'))::INTEGER AS list_length, count(*) AS n_papers,
       (SELECT avg(len(regexp_extract_all(ref_list, '[0-9]+'))) FROM papers) AS mean_length
FROM papers
WHERE ref_list IS NOT NULL
GROUP BY list_length
