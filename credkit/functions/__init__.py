"""Column expressions shared across jobs; all run JVM-side."""
