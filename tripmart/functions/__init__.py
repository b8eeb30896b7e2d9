"""Column expressions. Each is built from Spark built-ins and runs inside the JVM."""
