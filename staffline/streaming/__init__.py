"""Structured Streaming jobs over dropped exports and portal event feeds."""
