"""The pipelines, as pure functions from DataFrames to DataFrames."""
