SELECT opco, offer_date,
       nullif(promotion_header_id, '') AS promotion_header_id,
       nullif(customer_hash, '') AS customer_hash,
       nullif(material_number, '') AS material_number
FROM offers
JOIN opco_settings USING (opco)
WHERE offer_date = DATE '2024-05-14'
