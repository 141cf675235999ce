"""Data quality checks that show data owners what the build would silently drop or duplicate."""
