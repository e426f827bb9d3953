"""Column expressions shared by the operators. All of them are evaluated inside the JVM."""
