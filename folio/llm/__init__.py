"""Preparing text for language-model training: filters, de-duplication, scoring and packing."""
