SELECT *, bytes_before // 1000000 + 1 AS batch_no
FROM (
    SELECT opco, customer_hash, strlen(prompt) AS prompt_bytes,
           (sum(prompt_bytes) OVER (PARTITION BY opco ORDER BY customer_hash NULLS FIRST)
            - prompt_bytes)::BIGINT AS bytes_before
    FROM recipes
    WHERE offer_date = DATE '2024-05-14'
)
