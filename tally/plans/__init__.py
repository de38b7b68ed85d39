"""The jobs: invoices per seller, the largest book categories, and saved counts."""
