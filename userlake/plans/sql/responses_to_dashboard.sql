WITH raw_users AS (SELECT *, fetched_at AS arrived_at FROM ({{users_json_ingest}}))
SELECT * FROM ({{dashboard_report}})
