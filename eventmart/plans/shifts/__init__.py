"""Sessionization of gate events into shifts, and long-shift detection."""
