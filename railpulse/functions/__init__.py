"""Column-level rules shared by the tables and reports."""
