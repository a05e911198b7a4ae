"""Column functions: hash keys, hashdiffs, audit columns and survivor ordering."""
