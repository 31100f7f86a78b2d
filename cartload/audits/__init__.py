"""Data quality audits that detect missing, duplicate and unreconciled records."""
