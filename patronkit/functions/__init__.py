"""Column expressions that run in the JVM, require no shuffle and support streaming DataFrames."""
