"""End-to-end pipelines from exports and downloads to the history table and its report."""
