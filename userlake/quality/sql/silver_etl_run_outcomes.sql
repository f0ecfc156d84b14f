WITH runs AS (
    SELECT response_id, fetched_at, nullif(len(objects), 0) AS n_extracted,
           CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code <> 200 THEN 'http_error'
                WHEN objects IS NULL THEN 'bad_body' WHEN len(objects) = 0 THEN 'empty' ELSE 'loaded' END AS outcome
    FROM ({{response_objects}})
)
SELECT response_id, outcome, n_extracted,
       last_value(if(outcome = 'loaded', response_id, NULL) IGNORE NULLS) OVER in_order AS silver_response_id,
       last_value(n_extracted IGNORE NULLS) OVER in_order AS silver_rows
FROM runs
WINDOW in_order AS (ORDER BY fetched_at, response_id)
