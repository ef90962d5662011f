"""Jobs taking (spark, data_dir): each reads the input tables from the
folder, composes operators and returns a DataFrame.  SQL statements of the
results sit next to the jobs as *_SQL constants."""
