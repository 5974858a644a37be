"""Data quality reports for the sources, the stored data and the sync between them."""
