SELECT DISTINCT opco, offer_date, customer_hash
FROM offers
