SELECT opco, customer_hash, offer_date, recipe
FROM recipes
QUALIFY offer_date = max(offer_date) OVER (PARTITION BY opco, customer_hash)
