"""DataFrame transformations: build steps, report steps and shared utilities."""
