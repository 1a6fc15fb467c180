SELECT run_id, c_id, opco, offer_date, customer_hash, recipe, replied_at AS timestamp
FROM recipe_requests
JOIN replies USING (run_id, c_id)
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY run_id, c_id ORDER BY replied_at DESC, reply_id DESC) = 1
