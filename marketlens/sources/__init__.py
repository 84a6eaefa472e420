"""Readers for raw text, encoded text, stored tables, JDBC and documents."""
