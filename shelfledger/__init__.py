"""Build clean daily stock history from manual spreadsheets, logs and change feeds with Spark."""

__version__ = "0.1.0"
