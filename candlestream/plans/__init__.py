"""Jobs: each reads the tables it needs from a folder and returns the result DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional parameters, sets the session to UTC and builds a plan of the
operators; nothing is collected. Jobs that must leave a table behind write it under the shared work folder and
return a read of what they wrote.
"""
