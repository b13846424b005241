"""End-to-end jobs over the raw tables; each takes (spark, root) where root holds <table>.parquet."""
