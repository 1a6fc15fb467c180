WITH calendar AS (
    SELECT opco, unnest(generate_series(
               (SELECT min(offer_date) FROM offers),
               (SELECT max(offer_date) FROM offers),
               INTERVAL 1 DAY
           ))::DATE AS offer_date
    FROM (SELECT DISTINCT opco FROM offers)
),
arrivals AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE > offer_date AS is_late,
           [promotion_header_id, customer_hash, material_number] AS allocation
    FROM offers
)
SELECT opco, offer_date,
       count(allocation) AS n_offers,
       count(*) FILTER (is_late) AS n_late,
       count(DISTINCT customer_hash) FILTER (is_late) AS n_late_customers,
       n_offers - count(DISTINCT allocation) AS n_repeats,
       max(received_at) AS last_received_at
FROM calendar
LEFT JOIN arrivals USING (opco, offer_date)
GROUP BY opco, offer_date
