"""Data-quality reports on the sheets, the logs and the stored history."""
