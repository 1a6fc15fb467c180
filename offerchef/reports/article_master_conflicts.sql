SELECT opco, ltrim(article_number, '0') AS article_key,
       count(in_articles) AS n_article_rows,
       count(in_hierarchy) AS n_hierarchy_rows,
       count(DISTINCT nullif(article_ft, '')) AS n_names,
       count(DISTINCT nullif(department, '')) AS n_departments,
       n_article_rows * n_hierarchy_rows AS fan_out
FROM (
    SELECT *, true AS in_articles FROM articles
    UNION ALL BY NAME
    SELECT *, true AS in_hierarchy FROM article_hierarchy
)
WHERE article_number IS NOT NULL
GROUP BY opco, article_key
HAVING [n_article_rows, n_hierarchy_rows, n_names, n_departments] <> [1, 1, 1, 1]
