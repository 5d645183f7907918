"""The batch jobs.

A job is a function of a session and a site, which is an `Environment` or a folder of source
tables, and returns a DataFrame. Beside each module, `<module>_sql` states the same results in
plain DuckDB SQL; the tests hold the two to the same answers.
"""
