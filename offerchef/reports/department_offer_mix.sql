SELECT CASE grouping(offer_date, department)
           WHEN 0 THEN 'department' WHEN 1 THEN 'day' ELSE 'opco'
       END AS grain,
       opco, offer_date, department,
       count(*) AS n_rows,
       count(DISTINCT customer_hash) AS n_customers,
       count(DISTINCT material_number) AS n_materials
FROM offers
JOIN departments USING (opco, material_number)
GROUP BY opco, ROLLUP (offer_date, department)
