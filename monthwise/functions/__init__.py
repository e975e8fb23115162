"""Column expressions. All run in the JVM and return null for unparseable input instead of raising an error."""
