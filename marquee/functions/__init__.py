"""Column expressions: JSON values, money, dates, durations, ids and strict casts."""
