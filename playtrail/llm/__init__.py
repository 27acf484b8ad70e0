"""Preparing text for language-model training: filters, de-duplication, mixing, formatting and scoring."""
