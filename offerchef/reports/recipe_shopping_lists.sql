SELECT used.opco, used.customer_hash, published_at, ingredient,
       CASE WHEN count(material_number) > 0 THEN 'offered'
            WHEN [used.opco, ingredient] IN (
                SELECT [opco, upper(unnest(pantry))] FROM opco_settings
            ) THEN 'pantry'
            ELSE 'extra'
       END AS source,
       min(material_number) AS material_number
FROM ingredients AS used
LEFT JOIN matches
       ON matches.opco = used.opco
      AND matches.offer_date = used.offer_date
      AND matches.customer_hash = used.customer_hash
      AND is_listed AND contains(upper(article_ft), ingredient)
GROUP BY used.opco, used.customer_hash, published_at, ingredient
