"""Column expressions. All modules except ``user_rules`` use built-in Spark functions and run in the JVM."""
