"""Maintenance jobs that audit and repair data quality issues left by earlier loads."""
