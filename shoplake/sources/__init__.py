"""Readers for warehouse tables, landed files and message topics."""
