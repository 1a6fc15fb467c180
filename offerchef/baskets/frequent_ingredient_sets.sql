WITH totals AS (SELECT opco, count(*) AS total FROM baskets GROUP BY opco),
ones AS (
    SELECT * FROM basket_members JOIN totals USING (opco)
    QUALIFY 100 * count(*) OVER (PARTITION BY opco, material_number) >= greatest(total, 500)
),
twos AS (
    SELECT ones.*, [stem.material_number, ones.material_number] AS members
    FROM ones AS stem JOIN ones USING (opco, offer_date, customer_hash)
    WHERE stem.material_number < ones.material_number
    QUALIFY 100 * count(*) OVER (PARTITION BY opco, members) >= greatest(ones.total, 500)
),
threes AS (
    SELECT ones.*, list_append(stem.members, ones.material_number) AS members
    FROM twos AS stem JOIN ones USING (opco, offer_date, customer_hash)
    WHERE stem.material_number < ones.material_number
    QUALIFY 100 * count(*) OVER (PARTITION BY opco, stem.members, ones.material_number)
            >= greatest(ones.total, 500)
),
fours AS (
    SELECT ones.*, list_append(stem.members, ones.material_number) AS members
    FROM threes AS stem JOIN ones USING (opco, offer_date, customer_hash)
    WHERE stem.material_number < ones.material_number
)
SELECT opco, array_to_string(members, ',') AS materials, len(members)::INT AS n_materials,
       count(*) AS n_baskets, count(*) / total AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY opco, members, total
HAVING 100 * count(*) >= greatest(total, 500)
