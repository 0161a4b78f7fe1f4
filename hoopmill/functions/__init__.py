"""Column expressions for metrics, model quality rules and text formatting, evaluated in the JVM."""
