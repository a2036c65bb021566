"""Column expressions for dates, money, text and CSV fields, using only built-in Spark functions."""
