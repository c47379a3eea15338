"""Workload analysis by employee and across the department hierarchy."""
