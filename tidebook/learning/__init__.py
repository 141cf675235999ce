"""Models that suggest missing categories, detail flags and zone clusters."""
