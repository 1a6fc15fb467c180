SELECT opco, offer_date,
       row_number() OVER (
           PARTITION BY opco, offer_date ORDER BY n_customers DESC, material_number
       )::INT AS place,
       material_number, article_ft, n_customers
FROM (
    SELECT opco, offer_date, material_number,
           min(article_ft) AS article_ft,
           count(DISTINCT customer_hash) AS n_customers
    FROM matches
    WHERE is_food AND customer_hash IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
