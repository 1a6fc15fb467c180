SELECT opco, offer_date, customer_hash, lag(offer_date) OVER by_day AS previous_date, recipe
FROM recipes
WINDOW by_day AS (PARTITION BY opco, customer_hash ORDER BY offer_date)
QUALIFY printed_items IS DISTINCT FROM lag(printed_items) OVER by_day
