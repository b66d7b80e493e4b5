"""Column expressions. All are built from Spark functions and run inside the JVM."""
