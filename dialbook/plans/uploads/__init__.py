"""Ingestion of campaign files uploaded as raw CSV, each with its own header."""
