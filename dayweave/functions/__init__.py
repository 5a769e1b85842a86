"""Column expressions shared by all jobs. They run inside the JVM and ignore the session time zone."""
