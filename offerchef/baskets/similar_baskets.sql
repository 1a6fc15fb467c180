WITH members AS (
    SELECT opco, array_to_string(materials, ',') AS basket, len(materials) AS size,
           unnest(materials) AS material_number
    FROM (SELECT DISTINCT * FROM baskets)
)
SELECT opco, a.basket AS basket_a, b.basket AS basket_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a
JOIN members AS b USING (opco, material_number)
WHERE a.basket < b.basket
GROUP BY opco, a.basket, b.basket, a.size, b.size
HAVING similarity >= 0.75
