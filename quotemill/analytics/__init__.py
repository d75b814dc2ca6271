"""Descriptive analyses of the warehouse tables. Each is a lazy plan of built-in functions."""
