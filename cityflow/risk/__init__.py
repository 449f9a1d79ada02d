"""The combined pollution and traffic pressure score, and the maps and recommendations derived from it."""
