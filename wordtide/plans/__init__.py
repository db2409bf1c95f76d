"""Jobs over the landed tables, one function of (spark, root) per job, with DuckDB SQL where SQL states the answer."""
