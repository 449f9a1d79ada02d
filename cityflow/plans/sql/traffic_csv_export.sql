SELECT * FROM {traffic_clean}
