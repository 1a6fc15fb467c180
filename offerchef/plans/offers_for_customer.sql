SELECT opco, offer_date, promotion_header_id, customer_hash, material_number, department, article_ft
FROM matches
JOIN (
    SELECT opco, customer_hash
    FROM offers
    WHERE customer_hash IS NOT NULL
    GROUP BY opco, customer_hash
    QUALIFY row_number() OVER (PARTITION BY opco ORDER BY count(*) DESC, customer_hash) = 1
) USING (opco, customer_hash)
WHERE is_listed
