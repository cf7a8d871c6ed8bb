"""Column expressions shared by the operators: vectors, numbers, hashing."""
