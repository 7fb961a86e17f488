"""Column expressions for JSON, payloads, timestamps and monetary amounts. All run natively in the JVM."""
