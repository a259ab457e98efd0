"""Data quality assertions and load audits for the warehouse."""
