"""The jobs: each takes DataFrames (or table locations) and returns a DataFrame."""
