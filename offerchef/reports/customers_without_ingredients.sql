SELECT opco, offer_date, customer_hash,
       CASE WHEN customer_hash IS NULL THEN 'null_customer'
            WHEN has_list IS NULL THEN 'no_match'
            WHEN NOT has_list THEN 'no_food'
            ELSE 'no_name'
       END AS reason,
       n_offers
FROM (SELECT opco, offer_date, customer_hash, count(*) AS n_offers FROM offers GROUP BY ALL)
LEFT JOIN (
    SELECT opco, offer_date, customer_hash,
           bool_or(is_listed) AS has_list,
           bool_or(is_listed AND article_ft <> '') AS has_name
    FROM matches
    GROUP BY ALL
) USING (opco, offer_date, customer_hash)
WHERE has_name IS NOT true
