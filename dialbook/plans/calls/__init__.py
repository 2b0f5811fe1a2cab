"""Maintenance and reporting jobs for the call log."""
