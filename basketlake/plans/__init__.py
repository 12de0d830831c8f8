"""End-to-end jobs: bronze landing, silver cleaning, loads, gold tables and reports."""
