SELECT * FROM {run_hours}
