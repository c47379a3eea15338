"""Tests for the eventmart library."""
