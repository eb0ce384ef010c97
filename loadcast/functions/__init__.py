"""Column expressions: month arithmetic, contract terms and hedge factors."""
