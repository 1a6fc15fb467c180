SELECT opco, offer_date, promotion_header_id, customer_hash, material_number
FROM offers
