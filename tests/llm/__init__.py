"""Tests for the corpus operators. All texts, pages and notices built by these tests are synthetic."""
