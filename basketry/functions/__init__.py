"""Column expressions: dates, numbers, business labels and persona text."""
