"""Read source tables and persist results and intermediate data to shared storage."""
