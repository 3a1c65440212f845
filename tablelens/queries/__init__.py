"""Ready-made reports. Each is a function of a session and a folder of Parquet tables.

They fix the parameters of the operators and jobs, and never change the data folder: whatever a job
stores goes to a fresh place in the session's shared scratch folder.

Beside each module, a ``*_sql`` module states the same results in plain DuckDB SQL wherever SQL can.
The tests hold the two against each other.
"""
