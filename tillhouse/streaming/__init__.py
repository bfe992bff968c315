"""Streaming loads that keep warehouse tables up to date as source files arrive."""
