SELECT opco, offer_date, customer_hash, n_items, recipe
FROM recipes
