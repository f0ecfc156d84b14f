SELECT run_date, run_id
FROM (SELECT *, CAST(make_timestamp(epoch_us(uploaded_at)) AS DATE) AS run_date FROM daily_runs)
WHERE uploaded_at IS NOT NULL AND run_id IN (SELECT run_id FROM daily_users)
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY uploaded_at DESC, run_id DESC) = 1
