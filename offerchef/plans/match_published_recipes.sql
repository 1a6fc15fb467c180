WITH parts AS (
    SELECT DISTINCT opco, recipe, ingredient,
           NOT coalesce(list_contains([upper(staple) FOR staple IN pantry], ingredient), false)
               AS is_needed
    FROM ingredients AS part
    JOIN past_recipes AS text USING (opco, published_at)
    LEFT JOIN opco_settings USING (opco)
    WHERE part.customer_hash IS NOT DISTINCT FROM text.customer_hash
),
offered AS (
    SELECT DISTINCT opco, customer_hash, ingredient
    FROM matches JOIN (SELECT DISTINCT opco, ingredient FROM parts) USING (opco)
    WHERE offer_date = DATE '2024-05-14' AND is_listed AND contains(upper(article_ft), ingredient)
),
best AS (
    SELECT opco, customer_hash, recipe, count(*) AS n_offered,
           n_needed - count(*) FILTER (is_needed) AS n_extra
    FROM offered
    JOIN (
        SELECT *, count(*) FILTER (is_needed) OVER (PARTITION BY opco, recipe) AS n_needed FROM parts
    ) USING (opco, ingredient)
    GROUP BY opco, customer_hash, recipe, n_needed
    HAVING n_extra <= 2
    QUALIFY row_number() OVER (
        PARTITION BY opco, customer_hash ORDER BY n_offered DESC, n_extra, recipe
    ) = 1
)
SELECT opco, customer_hash, recipe, n_offered, n_extra
FROM lists LEFT JOIN best USING (opco, customer_hash)
WHERE offer_date = DATE '2024-05-14'
