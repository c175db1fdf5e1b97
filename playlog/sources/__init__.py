"""Readers of landed pages and raw lines, the stored star tables, and the JDBC sink."""
