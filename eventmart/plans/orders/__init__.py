"""Reports on the state, history and forecasts of positions, derived from the order change log."""
