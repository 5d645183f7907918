"""Streaming jobs that incrementally update tables as source files arrive.

Laboratory records can arrive weeks late and out of order, and reports must include all of them.
Jobs therefore set no watermarks, and results are independent of arrival order, batch boundaries
and restarts. Each job module has a companion `<module>_sql` that defines its final tables in SQL.
"""
