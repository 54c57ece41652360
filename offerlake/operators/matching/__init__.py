"""Batch ranking of offers for candidate profiles, and ranking evaluation."""
