"""Column expressions for membership predicates, decimal amounts and text normalization."""
