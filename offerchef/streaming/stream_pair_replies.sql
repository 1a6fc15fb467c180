SELECT sent.run_id, sent.c_id, opco, customer_hash, reply_id, replied_at, recipe
FROM recipe_requests AS sent
LEFT JOIN replies
       ON replies.run_id = sent.run_id AND replies.c_id = sent.c_id AND is_usable
      AND epoch_us(replied_at) - epoch_us(sent_at) BETWEEN 0 AND 15 * 60 * 1000000
