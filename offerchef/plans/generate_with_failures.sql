SELECT opco, customer_hash,
       CASE WHEN length(prompt) <= 4000 THEN recipe END AS recipe,
       CASE WHEN length(prompt) > 4000 THEN 'too_long' END AS error,
       if(length(prompt) <= 4000 AND md5(prompt) LIKE '0%', 2, 1) AS attempts
FROM recipes
WHERE offer_date = DATE '2024-05-14'
