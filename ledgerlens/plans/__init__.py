"""Jobs over a profile folder: each takes ``(spark, profile_dir)`` and returns a DataFrame.

A job reads the tables it needs from the folder and composes operators; the
work stays lazy until the caller acts on the result.
"""
