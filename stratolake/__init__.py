"""Layered tables and analytics for city weather readings, built on PySpark."""
