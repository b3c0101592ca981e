"""Read-only analyses. Each takes ``(spark, source)`` and returns a DataFrame.

The ``.sql`` file of the same name holds the equivalent SQL query; the tests compare the two results.
"""
