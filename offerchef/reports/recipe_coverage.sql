SELECT coalesce(offered.opco, published.opco) AS opco,
       coalesce(offered.offer_date, published.offer_date) AS run_date,
       count(offered.opco) AS n_offered,
       count(offered.opco) FILTER (has_text) AS n_served,
       count(offered.opco) FILTER (NOT has_text) AS n_blank,
       count(*) FILTER (published.opco IS NULL) AS n_missing,
       count(*) FILTER (offered.opco IS NULL) AS n_unexpected
FROM (SELECT DISTINCT opco, offer_date, customer_hash FROM offers) AS offered
FULL JOIN (
    SELECT opco, offer_date, customer_hash, bool_or(coalesce(recipe, '') <> '') AS has_text
    FROM publications
    GROUP BY ALL
) AS published
    ON offered.opco = published.opco
   AND offered.offer_date = published.offer_date
   AND offered.customer_hash IS NOT DISTINCT FROM published.customer_hash
GROUP BY ALL
