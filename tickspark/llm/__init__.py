"""Operators that prepare document corpora for training language models."""
