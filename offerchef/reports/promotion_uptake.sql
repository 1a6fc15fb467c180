SELECT opco, promotion_header_id,
       count(DISTINCT (customer_hash, offer_date)) AS n_lists,
       count(DISTINCT (customer_hash, offer_date))
           FILTER (contains(upper(article_ft), ingredient)) AS n_cooked,
       n_cooked / n_lists AS uptake
FROM matches
SEMI JOIN publications USING (opco, offer_date, customer_hash)
LEFT JOIN ingredients USING (opco, offer_date, customer_hash)
WHERE is_listed
GROUP BY opco, promotion_header_id
