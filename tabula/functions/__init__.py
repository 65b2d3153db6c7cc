"""Column expressions shared by the operators: keyed hashing, text cleaning, scoring."""
