SELECT opco, offer_date, customer_hash, last_sent_at,
       max(received_at) AS last_received_at,
       count(*) AS n_offers,
       count(*) FILTER (received_at > last_sent_at) AS n_missed
FROM offers
SEMI JOIN (FROM matches WHERE is_listed) USING (opco, material_number)
JOIN (
    SELECT opco, offer_date, customer_hash, max(sent_at) AS last_sent_at
    FROM recipe_requests
    GROUP BY ALL
) USING (opco, offer_date, customer_hash)
GROUP BY opco, offer_date, customer_hash, last_sent_at
HAVING n_missed > 0
