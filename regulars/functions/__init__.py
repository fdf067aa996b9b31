"""Column expressions and calendar arithmetic. All expressions run inside the JVM."""
