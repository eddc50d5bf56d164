"""End-to-end jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame.

Jobs that write outputs (the store, quarantines, models) put them in a fresh
folder under the session's shared checkpoint folder and return the written
table read back.
"""
