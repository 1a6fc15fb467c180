SELECT opco, offer_date, received_at, promotion_header_id, customer_hash, material_number,
       department, article_ft, is_food
FROM matches
