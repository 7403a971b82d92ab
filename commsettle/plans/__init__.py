"""Whole-run compositions of the operators."""
