WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY opco, material_number) AS n_baskets FROM basket_members
)
SELECT opco, material_number,
       row_number() OVER (
           PARTITION BY opco, material_number ORDER BY n_together DESC, companion
       )::INT AS place,
       companion, n_together,
       n_together * total / by_chance AS lift
FROM (
    SELECT opco, a.material_number, b.material_number AS companion,
           a.n_baskets * b.n_baskets AS by_chance,
           count(*) AS n_together
    FROM members AS a
    JOIN members AS b USING (opco, offer_date, customer_hash)
    WHERE a.material_number <> b.material_number
    GROUP BY ALL
)
JOIN (SELECT opco, count(*) AS total FROM baskets GROUP BY opco) USING (opco)
WHERE n_together >= 2
QUALIFY place <= 2
