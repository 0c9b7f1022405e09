"""Queries over the stored tables: each is a function of (spark, folder) returning a DataFrame."""
