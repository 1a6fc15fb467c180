WITH logged AS (
    SELECT opco, customer_hash, first(recipe ORDER BY replied_at DESC, reply_id DESC) AS recipe
    FROM recipe_requests
    JOIN replies USING (run_id, c_id)
    WHERE is_usable AND offer_date = DATE '2024-05-14'
    GROUP BY opco, customer_hash
)
SELECT fresh.opco, fresh.customer_hash,
       coalesce(logged.recipe, fresh.recipe) AS recipe,
       logged.recipe IS NOT NULL AS reused
FROM recipes AS fresh
LEFT JOIN logged
       ON logged.opco = fresh.opco AND logged.customer_hash IS NOT DISTINCT FROM fresh.customer_hash
WHERE offer_date = DATE '2024-05-14'
