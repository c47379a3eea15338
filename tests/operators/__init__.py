"""Tests for the general-purpose operators against brute-force reference implementations."""
