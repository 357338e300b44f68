"""Column expressions shared by the register jobs."""
