"""The trip domain: models and warehouse build, questions, routes, reports, loads, messages and the duration model.

Each ``<name>_job(spark, tables)`` function reads the tables under one
folder and returns its result; the ``*_sql`` modules beside them state in
SQL what many of the jobs return.
"""
