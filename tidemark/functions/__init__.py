"""Column expressions used by the operators: text cleaning, CSV fields, names and type tests."""
