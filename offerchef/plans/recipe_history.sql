SELECT opco, customer_hash,
       min(published_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY opco, customer_hash ORDER BY valid_from) AS valid_to,
       recipe,
       count(*) AS n_publications
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY opco, customer_hash ORDER BY published_at)
           - row_number() OVER (PARTITION BY opco, customer_hash, recipe ORDER BY published_at)
           AS island
    FROM past_recipes
)
GROUP BY opco, customer_hash, recipe, island
