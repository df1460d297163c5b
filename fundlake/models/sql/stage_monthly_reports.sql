SELECT * EXCLUDE (loaded_at) FROM monthly_arrivals
