"""Readers for the store's feeds. Every reader uses an explicit schema."""
