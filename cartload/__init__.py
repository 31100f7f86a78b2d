"""Load an online store's raw exports into typed tables, run data quality audits and build reports."""

__version__ = "0.1.0"
