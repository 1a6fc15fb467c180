WITH inserts AS (
    SELECT * EXCLUDE (file_path, line_no) FROM delivered_offers
    EXCEPT
    SELECT * EXCLUDE (received_at) FROM offers
),
merged_lists AS (
    SELECT opco, offer_date, customer_hash,
           string_agg(coalesce(printed, 'None'), ', ' ORDER BY article_ft NULLS FIRST) AS items
    FROM (SELECT * FROM inserts UNION ALL SELECT * EXCLUDE (received_at) FROM offers)
    JOIN departments USING (opco, material_number)
    JOIN names USING (opco, material_number)
    LEFT JOIN printed_names USING (article_ft)
    WHERE is_food OR opco <> 'RS'
    GROUP BY opco, offer_date, customer_hash
)
SELECT opco, offer_date, customer_hash, n_inserted,
       'recipe:' || md5(replace(replace(prompt_template, '{extra}', '2'),
                                '{articles}', concat('[', items, ']'))) AS recipe
FROM (SELECT opco, offer_date, customer_hash, count(*) AS n_inserted FROM inserts GROUP BY ALL)
JOIN opco_settings USING (opco)
LEFT JOIN merged_lists USING (opco, offer_date, customer_hash)
