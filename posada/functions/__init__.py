"""Column expressions shared by the operators: text cleaning, typed parsing,
dates and list handling. All are built-in Spark expressions (no Python UDFs),
so they run inside whole-stage code generation."""
