WITH classed AS (
    SELECT opco, customer_hash, published_at,
           CASE WHEN EXISTS (
                    FROM matches
                    WHERE matches.opco = used.opco
                      AND matches.offer_date = used.offer_date
                      AND matches.customer_hash = used.customer_hash
                      AND is_listed AND contains(upper(article_ft), ingredient)
                ) THEN 'offered'
                WHEN [opco, ingredient] IN (
                    SELECT [opco, upper(unnest(pantry))] FROM opco_settings
                ) THEN 'pantry'
                ELSE 'extra'
           END AS class
    FROM ingredients AS used
    UNION ALL
    SELECT opco, customer_hash, published_at, NULL FROM past_recipes
)
SELECT opco, customer_hash, published_at,
       count(class) AS n_ingredients,
       count(*) FILTER (class = 'offered') AS n_offered,
       count(*) FILTER (class = 'pantry') AS n_pantry,
       count(*) FILTER (class = 'extra') AS n_extra,
       n_extra <= 2 AS within_limit
FROM classed
GROUP BY opco, customer_hash, published_at
