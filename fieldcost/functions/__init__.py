"""Column expressions for exported text, wall-clock times, money and the pay calendar."""
