"""Data quality checks for rules the source does not enforce: referential integrity, codes, deliveries and balances."""
