{{silver_etl}}
