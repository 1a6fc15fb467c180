SELECT opco, customer_hash, published_at,
       CASE WHEN text = '' THEN 'blank'
            WHEN NOT regexp_matches(text, '[.!?…\p{So}][\s"''*_\p{Pe}\p{Pi}\p{Pf}\p{Sk}\x{FE0F}]*$')
                THEN 'cut_off'
            WHEN NOT regexp_matches(recipe, '(^|\n) *[-*] ') THEN 'no_ingredients'
            WHEN NOT regexp_matches(recipe, '(^|\n) *[0-9]+[.)] ') THEN 'no_steps'
            WHEN regexp_matches(text, '\n *[0-9]+[.)]$') THEN 'cut_off'
            WHEN length(recipe) > 3000 THEN 'too_long'
       END AS defect
FROM (SELECT *, rtrim(coalesce(recipe, ''), E' \t\r\n') AS text FROM past_recipes)
WHERE defect IS NOT NULL
