SELECT opco, offer_date,
       count(*) AS n_offers,
       count(*) FILTER (coalesce(material_number, '') = '') AS n_no_material,
       count(*) FILTER (material_number <> '' AND n_departments IS NULL) AS n_no_hierarchy,
       count(*) FILTER (n_departments > 0 AND n_names IS NULL) AS n_no_article,
       count(*) FILTER (n_names > 0 AND NOT has_food) AS n_non_food,
       count(*) FILTER (n_names > 0 AND has_food) AS n_food,
       coalesce(sum(n_departments * n_names), 0)::BIGINT AS n_joined_rows
FROM offers
LEFT JOIN (
    SELECT opco, material_number, count(*) AS n_departments, bool_or(is_food) AS has_food
    FROM departments
    GROUP BY ALL
) USING (opco, material_number)
LEFT JOIN (
    SELECT opco, material_number, count(*) AS n_names FROM names GROUP BY ALL
) USING (opco, material_number)
GROUP BY opco, offer_date
