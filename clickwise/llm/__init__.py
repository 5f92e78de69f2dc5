"""Preparation of text for language-model training: filtering, de-duplication, tokens, archives."""
