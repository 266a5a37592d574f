"""Tests for the corpus operators. All texts, vectors and corrupted data are synthetic."""
