SELECT run_date, name, email, age, gender, location, registration_date
FROM daily_users JOIN ({{final_uploads}}) USING (run_id)
