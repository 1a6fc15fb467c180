SELECT * EXCLUDE (latencies),
       latencies[(50 * len(latencies) + 99) // 100] AS p50_latency_ms,
       latencies[(95 * len(latencies) + 99) // 100] AS p95_latency_ms
FROM (
    SELECT opco, make_timestamp(epoch_us(replied_at))::DATE AS call_date,
           count(*) AS n_calls,
           count(*) FILTER (outcome = 'ok') AS n_ok,
           coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
           list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
    FROM replies
    LEFT JOIN recipe_requests USING (run_id, c_id)
    GROUP BY opco, call_date
)
