"""Operators that turn raw web crawls into training corpora."""
