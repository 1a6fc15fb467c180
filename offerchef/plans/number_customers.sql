SELECT *,
       row_number() OVER (PARTITION BY opco, offer_date ORDER BY customer_hash NULLS FIRST) AS c_id
FROM (SELECT DISTINCT opco, offer_date, customer_hash FROM offers)
