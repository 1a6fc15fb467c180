SELECT opco, promotion_header_id,
       count(*) AS n_offers,
       count(DISTINCT material_number) AS n_materials,
       count(DISTINCT customer_hash) AS n_customers,
       count(DISTINCT customer_hash) FILTER (is_food) AS n_food_customers,
       min(offer_date) AS first_date,
       max(offer_date) AS last_date
FROM offers
LEFT JOIN (
    SELECT DISTINCT opco, material_number, is_food FROM matches WHERE is_food
) USING (opco, material_number)
GROUP BY ALL
