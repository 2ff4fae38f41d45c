"""Column expression helpers. Each takes columns, returns a column and is evaluated entirely in the JVM."""
