SELECT opco, customer_hash, published_at,
       len(regexp_extract_all(coalesce(recipe, ''), '[A-Za-z\x{00C0}-\x{024F}]')) AS n_latin,
       len(regexp_extract_all(coalesce(recipe, ''), '[\x{0370}-\x{03FF}]')) AS n_greek,
       len(regexp_extract_all(coalesce(recipe, ''), '[\x{0400}-\x{04FF}]')) AS n_cyrillic,
       CASE greatest(n_latin, n_greek, n_cyrillic)
           WHEN 0 THEN 'none' WHEN n_latin THEN 'latin' WHEN n_greek THEN 'greek' ELSE 'cyrillic'
       END AS script,
       (opco = 'RS' AND script = 'latin') OR (opco = 'GR' AND script = 'greek') AS as_expected
FROM past_recipes
