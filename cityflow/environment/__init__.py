"""Weather and air quality: daily runs, features, scores and patterns."""
