SELECT * FROM {traffic_hourly_score}
