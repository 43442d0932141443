"""Spatial analyses based on place coordinates from the city register."""
