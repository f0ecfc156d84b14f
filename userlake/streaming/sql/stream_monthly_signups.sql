{{monthly_signups}}
