SELECT * FROM @hourly_traffic({traffic_clean})
