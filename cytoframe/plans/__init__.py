"""End-to-end jobs; each takes (spark, tables folder, options) and returns a DataFrame."""
