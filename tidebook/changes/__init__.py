"""Change data capture (CDC): merge changes made after the export and audit their effects."""
