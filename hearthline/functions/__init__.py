"""Column expressions. They run inside the JVM, never fail on bad values and ignore the session time zone."""
