"""Tests for the jobs that maintain stored tables."""
