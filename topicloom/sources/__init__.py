"""Reading and writing logs, tables and models."""
