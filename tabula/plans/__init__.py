"""The analyses, one module per domain. Each function takes a session and a source
(a folder of Parquet tables or a mapping of DataFrames) and returns a DataFrame."""
