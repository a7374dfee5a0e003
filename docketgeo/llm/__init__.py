"""Operators that turn raw text into training data for language models."""
