"""marketlens: marketplace analytics on Spark DataFrames."""
