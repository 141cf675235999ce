"""Entity resolution for zone and species names."""
