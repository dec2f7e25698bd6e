"""Column expressions for flags, dates, money, text, tax ids and sheet cells."""
