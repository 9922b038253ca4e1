"""Column expressions that decode the source system's codes, dates, birth numbers and monetary amounts."""
