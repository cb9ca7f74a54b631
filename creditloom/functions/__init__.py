"""Row-level column expressions that run natively in the JVM."""
