"""Readers for input tables, folders of JSON files and the live APIs."""
