"""Preparation of language-model training text: cleaning, scoring, formatting and packing."""
