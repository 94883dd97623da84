"""Column functions. All are composed from built-in Spark expressions and run in the JVM."""
