"""Readers: topic envelopes, start positions, line feeds and JDBC tables."""
