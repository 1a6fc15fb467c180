SELECT opco, offer_date, customer_hash,
       min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_offers
FROM (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (
               PARTITION BY opco, offer_date, customer_hash ORDER BY received_at
           ) AS burst
    FROM (
        SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
                   PARTITION BY opco, offer_date, customer_hash ORDER BY received_at
               ) AS pause
        FROM offers
        WHERE customer_hash IS NOT NULL
    )
)
GROUP BY opco, offer_date, customer_hash, burst
