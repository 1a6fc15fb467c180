SELECT file_path, line_no, opco, offer_date, promotion_header_id, customer_hash, material_number
FROM delivered_offers
