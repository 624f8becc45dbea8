"""Column expressions for the times, fees and rates in top-up messages."""
