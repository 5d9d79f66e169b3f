"""Data quality checks for exports and the tables loaded from them."""
