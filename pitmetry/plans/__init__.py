"""Ready-made queries: functions of a session and a folder of Parquet tables that return a DataFrame.

Each wires operators, a job or a stream to those tables. A store or a database can stand in for the folder,
and is only read. What a query writes goes to a new store under the session's shared folder, and its
result is read back from there.
"""
