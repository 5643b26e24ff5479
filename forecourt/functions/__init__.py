"""Column expressions. They all run inside the JVM and start no job."""
