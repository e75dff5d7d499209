SELECT count(*) AS n_comments,
       count(DISTINCT [author]) AS n_authors,
       count(DISTINCT [link_id]) AS n_links,
       count(DISTINCT [parent_id]) AS n_parents,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       coalesce(max(score, 10), []) AS top_scores,
       coalesce(min(score, 10), []) AS bottom_scores
FROM forum_comments
