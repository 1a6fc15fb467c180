SELECT opco, offer_date, customer_hash, system_message, prompt
FROM recipes
