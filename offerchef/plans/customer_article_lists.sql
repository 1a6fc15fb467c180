SELECT opco, offer_date, customer_hash, n_items, n_unnamed, items
FROM lists
