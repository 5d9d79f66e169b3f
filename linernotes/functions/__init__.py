"""Column expressions, mostly for parsing raw text cells. All of them run in the JVM."""
