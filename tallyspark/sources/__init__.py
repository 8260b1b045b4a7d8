"""Readers of input tables and raw statement and bank-feed files."""
