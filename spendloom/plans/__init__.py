"""Ready-to-run queries, each a function of a session and a folder of source tables.

They put the library's parts together with the settings of one use, and double as examples. Those that
store tables do so in a new scratch warehouse. The ``*_sql`` modules state the same results in plain
DuckDB SQL, against which the queries are tested.
"""
