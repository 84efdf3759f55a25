"""Column expressions for strings, numbers, timestamps and measures, using only Spark built-ins."""
