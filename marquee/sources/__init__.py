"""Readers for the catalogue and its satellite tables, and the snapshot store."""
