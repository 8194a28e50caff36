"""Readers for landed tables, the bar archive and message topics, all with declared schemas."""
