"""Data quality: blocking gates, constraint audits, and diagnostic reports."""
