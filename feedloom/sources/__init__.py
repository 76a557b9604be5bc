"""Readers for stored tables, landed pages and live APIs."""
