"""The analyses. Each is a function of a session and an input folder that returns its report.

Those that write tables also take an output folder. Beside a module, `<module>_sql.py` restates its results
in plain DuckDB SQL where that is possible, and the tests hold the two to each other.
"""
