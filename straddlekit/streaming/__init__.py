"""Incremental jobs: quote cleaning, first quotes and weekly stock rows as files land."""
