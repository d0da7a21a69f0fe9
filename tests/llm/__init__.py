"""Tests for the corpus tools. All texts, labels and credentials are synthetic."""
