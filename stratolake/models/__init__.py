"""Models trained on the readings and the daily archive."""
