"""Readers: warehouse tables, CSV exports and landed pages of the sale-event feed."""
