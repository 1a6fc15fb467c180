SELECT opco, offer_date, promotion_header_id, customer_hash, material_number, department
FROM offers
JOIN departments USING (opco, material_number)
