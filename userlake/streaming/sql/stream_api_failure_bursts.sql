WITH failures AS (
    SELECT response_id, if(status_code IS NULL, 'no_answer', 'http_error') AS failure_kind,
           make_timestamp(epoch_us(fetched_at)) AS failed_at
    FROM api_responses
    WHERE status_code IS DISTINCT FROM 200
), marked AS (
    SELECT *, failed_at > lag(failed_at) OVER (PARTITION BY failure_kind ORDER BY failed_at, response_id)
                          + INTERVAL 300 SECONDS AS is_new
    FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY failure_kind ORDER BY failed_at, response_id) AS burst_no
    FROM marked
)
SELECT failure_kind, min(failed_at) AS first_at, max(failed_at) AS last_at, count(*) AS n_failures
FROM numbered
GROUP BY failure_kind, burst_no
