"""End-to-end jobs that read input files or tables and persist the results."""
