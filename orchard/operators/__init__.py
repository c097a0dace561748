"""Reusable DataFrame-to-DataFrame operators, free of any table names."""
