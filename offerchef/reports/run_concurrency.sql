WITH calls AS (
    SELECT run_id, replied_at - to_milliseconds(latency_ms) AS started_at, replied_at, latency_ms
    FROM replies
    WHERE latency_ms > 0
)
SELECT run_id, count(*) AS n_calls, max(n_open) AS peak_in_flight,
       first(started_at ORDER BY n_open DESC, started_at) AS peak_at,
       1000 * sum(latency_ms) / (epoch_us(max(replied_at)) - epoch_us(min(started_at)))
           AS mean_in_flight
FROM (
    SELECT *, (
        SELECT count(*)
        FROM calls AS other
        WHERE other.run_id = calls.run_id
          AND other.started_at <= calls.started_at AND calls.started_at < other.replied_at
    ) AS n_open
    FROM calls
)
GROUP BY run_id
