"""Readers: raw rating text, the Latin-1 title catalogue, CSV and the lake."""
