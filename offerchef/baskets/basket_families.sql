WITH RECURSIVE members AS (
    SELECT opco, array_to_string(materials, ',') AS basket, len(materials) AS size,
           unnest(materials) AS material_number
    FROM (SELECT DISTINCT * FROM baskets)
),
links AS MATERIALIZED (
    SELECT opco, a.basket, b.basket AS neighbour
    FROM members AS a
    JOIN members AS b USING (opco, material_number)
    GROUP BY opco, a.basket, b.basket, a.size, b.size
    HAVING 4 * count(*) >= 3 * (a.size + b.size - count(*))
),
reached (opco, basket, origin) AS (
    SELECT opco, basket, basket FROM members
    UNION
    SELECT opco, neighbour, origin FROM reached JOIN links USING (opco, basket)
    WHERE origin < neighbour
)
SELECT opco, basket, min(origin) AS family, count(*) OVER (PARTITION BY opco, family) AS n_baskets
FROM reached
GROUP BY opco, basket
