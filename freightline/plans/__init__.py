"""Jobs and queries: each query is a function of (spark, root) over the Bronze tables in root."""
