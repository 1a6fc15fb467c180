SELECT opco, customer_hash, recipe, timestamp,
       CASE WHEN NOT is_fresh THEN 'kept'
            WHEN count(*) OVER (PARTITION BY opco, customer_hash) > 1 THEN 'updated'
            ELSE 'inserted'
       END AS action
FROM (
    SELECT opco, customer_hash, recipe, published_at AS timestamp, false AS is_fresh
    FROM past_recipes
    UNION ALL
    SELECT opco, customer_hash, recipe, TIMESTAMPTZ '2024-05-14 12:00:00+00', true
    FROM recipes
    WHERE offer_date = DATE '2024-05-14'
)
QUALIFY row_number() OVER (
    PARTITION BY opco, customer_hash ORDER BY is_fresh DESC, timestamp DESC
) = 1
