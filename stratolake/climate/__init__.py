"""Long-term statistics over daily data with one row per place and reporting day."""
