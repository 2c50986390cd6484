"""Sensor data lake with consent filtering: landing, trusted and curated zones."""
