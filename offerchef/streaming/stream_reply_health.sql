SELECT to_timestamp(slot * 300) AS window_start,
       count(*) AS n_calls,
       count(*) FILTER (NOT is_usable) AS n_failed,
       count(*) FILTER (outcome = 'rate_limited') AS n_rate_limited,
       (coalesce(sum(prompt_tokens), 0) + coalesce(sum(completion_tokens), 0))::BIGINT AS tokens
FROM (SELECT *, epoch_us(replied_at) // 300000000 - unnest([0, 1]) AS slot FROM replies)
GROUP BY slot
