WITH in_names AS (SELECT DISTINCT [opco, material_number] AS key FROM names),
in_departments AS (SELECT DISTINCT [opco, material_number] AS key FROM departments),
in_both AS (FROM in_names INTERSECT FROM in_departments),
materials AS (
    SELECT opco, material_number,
           ltrim(regexp_replace(trim(material_number, ' '), '\.0$', ''), '0') AS repaired,
           count(*) AS n_offers,
           count(DISTINCT customer_hash) AS n_customers,
           min(offer_date) AS first_date,
           max(offer_date) AS last_date
    FROM offers
    WHERE material_number IS NOT NULL
    GROUP BY opco, material_number
)
SELECT opco, material_number,
       CASE WHEN [opco, material_number] IN (FROM in_departments) THEN 'no_article'
            WHEN [opco, material_number] IN (FROM in_names) THEN 'no_hierarchy'
            WHEN [opco, repaired] IN (FROM in_both) THEN 'format'
            ELSE 'unknown'
       END AS reason,
       n_offers, n_customers, first_date, last_date
FROM materials
WHERE [opco, material_number] NOT IN (FROM in_both)
