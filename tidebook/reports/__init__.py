"""Additional reports by type, year, species, zone and notice, and on rule duration."""
