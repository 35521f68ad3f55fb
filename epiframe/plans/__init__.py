"""The analyses: each is a DataFrame -> DataFrame function over current feed rows."""
