SELECT run_id, name, email, age, gender, location, registration_date FROM daily_users
