"""Readers for the surveillance feeds and the fetched portal pages."""
