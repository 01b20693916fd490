"""Relational operators of the split: key sets, prunes, updates and checks."""
