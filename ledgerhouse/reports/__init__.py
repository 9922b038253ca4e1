"""Reports on accounts, districts, payments and loans."""
