"""Column expressions for text, numbers, dates and money. All of them run inside the JVM."""
