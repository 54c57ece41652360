"""Declarative job board definitions: the JSON path to a response's postings and their mapping to offer fields."""
