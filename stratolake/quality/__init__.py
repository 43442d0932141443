"""Data quality checks for exports, readings and sensors."""
