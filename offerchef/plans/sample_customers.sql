SELECT *
FROM (SELECT DISTINCT opco, offer_date, customer_hash FROM offers)
QUALIFY row_number() OVER (PARTITION BY opco, offer_date ORDER BY customer_hash NULLS FIRST) <= 20
