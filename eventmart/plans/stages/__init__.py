"""Fulfilment stage assignment for active order positions, and related reports."""
