"""Jobs that turn a corpus of raw text into training data.

Each module holds one operator and the ``*_job(spark, tables)`` functions that
apply it to a folder of tables. Nothing else in the library imports this
package, so it can be left out of a deployment.
"""
