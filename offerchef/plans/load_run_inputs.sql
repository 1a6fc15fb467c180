WITH day_offers AS (SELECT * FROM offers WHERE offer_date = DATE '2024-05-14'),
cells (opco, input_name, column_name, value) AS (
    SELECT opco, 'offers', 'promotion_header_id', nullif(promotion_header_id, '') FROM day_offers
    UNION ALL SELECT opco, 'offers', 'customer_hash', nullif(customer_hash, '') FROM day_offers
    UNION ALL SELECT opco, 'offers', 'material_number', nullif(material_number, '') FROM day_offers
    UNION ALL SELECT opco, 'articles', 'article_number', article_number FROM articles
    UNION ALL SELECT opco, 'articles', 'article_ft', article_ft FROM articles
    UNION ALL SELECT opco, 'article_hierarchy', 'article_number', article_number
              FROM article_hierarchy
    UNION ALL SELECT opco, 'article_hierarchy', 'department', department FROM article_hierarchy
),
input_columns AS (
    SELECT opco,
           unnest(['offers', 'offers', 'offers', 'articles', 'articles',
                   'article_hierarchy', 'article_hierarchy']) AS input_name,
           unnest(['promotion_header_id', 'customer_hash', 'material_number', 'article_number',
                   'article_ft', 'article_number', 'department']) AS column_name
    FROM opco_settings
)
SELECT opco, input_name, column_name,
       count(cells.opco) AS n_rows,
       count(cells.opco) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct
FROM input_columns
LEFT JOIN cells USING (opco, input_name, column_name)
GROUP BY ALL
