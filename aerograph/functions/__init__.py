"""Column expressions shared by the plans: predicates, text rendering, geodesy."""
