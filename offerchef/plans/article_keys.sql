SELECT opco, article_number, ltrim(article_number, '0') AS article_key, article_ft
FROM articles
