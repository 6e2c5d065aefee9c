"""Column expressions that run natively in the JVM and support both batch and streaming DataFrames."""
