"""Graph operators: the property graph, pattern matching, size-checked joins and
iterative graph algorithms."""
