SELECT opco, offer_date,
       count(*) AS n_customers,
       coalesce(sum(n_all), 0)::BIGINT AS n_items_all,
       coalesce(sum(n_food), 0)::BIGINT AS n_items_food,
       count(*) FILTER (n_all > n_food) AS n_changed,
       count(*) FILTER (n_food = 0) AS n_emptied
FROM (SELECT DISTINCT opco, offer_date, customer_hash FROM offers WHERE customer_hash IS NOT NULL)
LEFT JOIN (
    SELECT opco, offer_date, customer_hash, count(*) AS n_all, count(*) FILTER (is_food) AS n_food
    FROM matches
    GROUP BY ALL
) USING (opco, offer_date, customer_hash)
GROUP BY opco, offer_date
