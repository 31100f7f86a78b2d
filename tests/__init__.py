"""Tests for the cartload library."""
