"""Verify, store and analyze signed JSON webhook deliveries for shipment events."""
