SELECT * EXCLUDE (loaded_at) FROM quarterly_arrivals
