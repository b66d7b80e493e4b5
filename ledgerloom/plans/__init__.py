"""Built-in jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs only wire together inputs, operators and persisted tables. Addresses and hashes are returned as hex strings.
Jobs that write tables also accept `warehouse_dir`, which defaults to a new warehouse in the cluster's shared directory.

Most jobs have an adjacent `.sql` file of the same name with an equivalent query in plain DuckDB SQL; see `statements`.
"""
