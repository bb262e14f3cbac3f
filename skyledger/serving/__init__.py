"""Serving-layer queries over the live readings store: views, dashboard panels and health checks."""
