SELECT opco, offer_date, count(*) AS n_prompts,
       sum(intercept + tokens_per_char * length(prompt)) AS prompt_tokens,
       sum(tokens_per_answer) AS completion_tokens,
       sum(millis_per_request) / 3600000 AS call_hours
FROM recipes
LEFT JOIN (
    SELECT opco,
           regr_intercept(prompt_tokens, prompt_chars) AS intercept,
           regr_slope(prompt_tokens, prompt_chars) AS tokens_per_char,
           avg(completion_tokens) AS tokens_per_answer
    FROM replies
    JOIN recipe_requests USING (run_id, c_id)
    WHERE outcome = 'ok' AND prompt_chars IS NOT NULL AND prompt_tokens IS NOT NULL
    GROUP BY opco
    HAVING count(DISTINCT prompt_chars) > 1
) USING (opco)
LEFT JOIN (
    SELECT opco, sum(latency_ms) / count(DISTINCT (run_id, c_id)) AS millis_per_request
    FROM replies
    JOIN recipe_requests USING (run_id, c_id)
    WHERE latency_ms IS NOT NULL
    GROUP BY opco
) USING (opco)
GROUP BY opco, offer_date
