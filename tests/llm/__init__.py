"""Tests for the corpus operators. All texts, names, numbers and secrets are synthetic."""
