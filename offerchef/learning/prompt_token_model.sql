WITH points AS (
    SELECT opco, prompt_chars AS x, prompt_tokens AS y
    FROM replies
    JOIN recipe_requests USING (run_id, c_id)
    WHERE outcome = 'ok' AND prompt_chars IS NOT NULL AND prompt_tokens IS NOT NULL
)
SELECT opco, count(*) AS n_points, intercept, tokens_per_char,
       sqrt(avg(pow(y - intercept - tokens_per_char * x, 2))) AS rmse
FROM points
JOIN (
    SELECT opco, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS tokens_per_char
    FROM points
    GROUP BY opco
    HAVING count(DISTINCT x) > 1
) USING (opco)
GROUP BY opco, intercept, tokens_per_char
