SELECT opco, article_number, ltrim(article_number, '0') AS article_key, department,
       coalesce(
           regexp_full_match(department, if(opco = 'GR', 'GS', 'S') || '(0[1-689]|1[0-7]|4[1456])'),
           false
       ) AS is_food
FROM article_hierarchy
