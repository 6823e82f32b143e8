"""Data quality checks for delivered files, the raw feed and the published table."""
