"""Column expressions shared by the operators: ids, geometry, text folding, time, JSON."""
