"""Operators that prepare text for language-model training, and their ready-made queries."""
