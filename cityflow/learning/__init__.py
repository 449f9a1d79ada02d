"""Models that predict nitrogen dioxide from weather, other pollutants and calendar features."""
