"""Operators that turn raw documents, pages and chat logs into training data for language models."""
