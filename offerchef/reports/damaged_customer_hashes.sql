SELECT opco, customer_hash,
       CASE WHEN length(digits) <> 64 THEN 'wrong_length'
            WHEN length(customer_hash) = 64 THEN 'upper_case'
            ELSE 'stray_characters'
       END AS damage,
       if(length(digits) = 64, digits, NULL) AS repaired_hash,
       length(digits) = 64 AND EXISTS (
           FROM offers WHERE offers.opco = damaged.opco AND offers.customer_hash = digits
       ) AS is_known,
       n_offers
FROM (
    SELECT opco, customer_hash, count(*) AS n_offers,
           lower(regexp_replace(customer_hash, '[^0-9a-fA-F]', '', 'g')) AS digits
    FROM offers
    WHERE NOT regexp_full_match(customer_hash, '[0-9a-f]{64}')
    GROUP BY opco, customer_hash
) AS damaged
