SELECT * FROM {finite_hours}
WHERE temperature_2m + precipitation + wind_speed_10m + carbon_monoxide + ozone + nitrogen_dioxide IS NOT NULL
