"""Reports on item locations, event history and movement between storage places."""
