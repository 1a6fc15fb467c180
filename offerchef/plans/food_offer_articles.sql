SELECT opco, offer_date, promotion_header_id, customer_hash, material_number, department, article_ft
FROM matches
WHERE is_food
