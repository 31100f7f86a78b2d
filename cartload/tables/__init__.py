"""Builders that transform source records into the ten warehouse tables."""
