"""Column expressions used inside the jobs (all JVM-side, no Python UDFs)."""
