"""Load raw text into the typed table: cleaning, constraints, load jobs and data quality reports."""
