SELECT opco, customer_hash, max(offer_date) AS last_offer_date,
       count(*) FILTER (kind = 'offer') AS n_offers,
       count(*) FILTER (kind = 'request') AS n_requests,
       count(*) FILTER (kind = 'reply') AS n_replies,
       count(*) FILTER (kind = 'recipe') AS n_recipes
FROM (
    SELECT opco, customer_hash, offer_date, 'offer' AS kind FROM offers
    UNION ALL
    SELECT opco, customer_hash, NULL, 'request' FROM recipe_requests
    UNION ALL
    SELECT opco, customer_hash, NULL, 'reply'
    FROM model_replies JOIN recipe_requests USING (run_id) WHERE r_id = c_id
    UNION ALL
    SELECT opco, customer_hash, NULL, 'recipe' FROM past_recipes
)
WHERE customer_hash IS NOT NULL
GROUP BY opco, customer_hash
HAVING count(*) FILTER (offer_date >= DATE '2024-05-14') = 0
