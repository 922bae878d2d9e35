"""Reusable DataFrame transformations: harmonisation, pairing, similarity joins and graph algorithms."""
