"""End-to-end jobs and reports."""
