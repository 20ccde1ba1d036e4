"""Jobs over a folder of tables (<name>.parquet), each returning a DataFrame, and SQL stating their results."""
