"""Tests for the corpus operators. All texts, addresses and credentials in them are synthetic."""
