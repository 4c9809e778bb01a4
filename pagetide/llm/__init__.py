"""Operators that turn a raw text corpus into training data: cleaning, deduplication, scoring, mixing, packing."""
