{{silver_users}}
