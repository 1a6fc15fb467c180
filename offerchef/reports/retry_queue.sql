SELECT opco, offer_date, customer_hash,
       count(DISTINCT [run_id, c_id]) AS n_requests,
       count(reply_id) AS n_replies,
       max(sent_at) AS last_sent_at,
       first(outcome ORDER BY replied_at DESC NULLS LAST, reply_id DESC) AS last_outcome
FROM recipe_requests
LEFT JOIN replies USING (run_id, c_id)
GROUP BY opco, offer_date, customer_hash
HAVING count(*) FILTER (is_usable) = 0
