"""Models trained on historical event logs and applied to later data."""
