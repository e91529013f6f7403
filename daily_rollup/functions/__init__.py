"""Column expressions used by the operators. All are built-in Spark SQL
functions except the name normaliser, a vectorised pandas UDF."""
