WITH readable AS (
    SELECT opco, line ->> 'customer_hash' AS customer_hash, delivered_at, batch_id, line_no,
           line ->> '$.body.choices[0].finish_reason' AS ending,
           CASE WHEN (line ->> 'status') = '200' AND ending = 'stop'
                     AND json_type(line, '$.body.choices[0].message.content') = 'VARCHAR'
                THEN nullif(line ->> '$.body.choices[0].message.content', '')
           END AS recipe
    FROM (SELECT *, if(json_valid(line_text), line_text, 'null')::JSON AS line FROM batch_result_lines)
    WHERE offer_date = DATE '2024-05-14'
      AND json_type(line, '$.customer_hash') IN ('VARCHAR', 'NULL')
      AND json_type(line, '$.status') IN ('BIGINT', 'UBIGINT')
)
SELECT served.opco, served.customer_hash,
       CASE WHEN batch_id IS NULL THEN 'missing'
            WHEN readable.recipe IS NOT NULL THEN 'ok'
            WHEN ending = 'length' THEN 'cut_off'
            ELSE 'failed'
       END AS outcome,
       readable.recipe, batch_id,
       count(batch_id) OVER (PARTITION BY served.opco, served.customer_hash) AS n_lines
FROM recipes AS served
LEFT JOIN readable
       ON served.opco = readable.opco
      AND served.customer_hash IS NOT DISTINCT FROM readable.customer_hash
WHERE served.offer_date = DATE '2024-05-14'
QUALIFY row_number() OVER (
    PARTITION BY served.opco, served.customer_hash
    ORDER BY readable.recipe IS NULL, delivered_at DESC, batch_id DESC, line_no DESC
) = 1
