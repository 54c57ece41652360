"""Tests for offerlake. ``TEST_DATA_DIR`` points to the folder containing the sample tables."""
