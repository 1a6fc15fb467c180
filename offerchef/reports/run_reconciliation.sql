SELECT run_id,
       count(*) FILTER (was_sent) AS n_requests,
       count(*) FILTER (was_sent AND n_usable > 0) AS n_answered,
       count(*) FILTER (was_sent AND n_usable = 0 AND n_replies > 0) AS n_failed,
       count(*) FILTER (was_sent AND n_replies = 0) AS n_silent,
       count(*) FILTER (was_sent AND n_usable > 1) AS n_ambiguous,
       coalesce(sum(n_replies) FILTER (NOT was_sent), 0)::BIGINT AS n_orphans,
       n_answered = n_requests AND n_ambiguous = 0 AND n_orphans = 0 AS one_to_one
FROM (
    SELECT run_id, c_id,
           count(sent_at) > 0 AS was_sent,
           count(reply_id) AS n_replies,
           count(*) FILTER (is_usable) AS n_usable
    FROM recipe_requests
    FULL JOIN replies USING (run_id, c_id)
    GROUP BY ALL
)
GROUP BY run_id
