WITH run AS (FROM recipes WHERE offer_date = DATE '2024-05-14'),
complete AS (
    SELECT opco FROM run GROUP BY opco HAVING NOT bool_or(opco = 'GR' AND md5(prompt)[1] = '0')
)
SELECT opco, customer_hash, recipe, TIMESTAMPTZ '2024-05-14 12:00:00+00' AS timestamp,
       true AS replaced
FROM run SEMI JOIN complete USING (opco)
UNION ALL
SELECT opco, customer_hash, recipe, published_at, false
FROM past_recipes SEMI JOIN opco_settings USING (opco) ANTI JOIN complete USING (opco)
QUALIFY published_at = max(published_at) OVER (PARTITION BY opco)
