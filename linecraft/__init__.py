"""linecraft: batch and streaming jobs over delivered text lines, on Spark.

Reads landing tables (one row per delivered line) or text folders, splits and
validates fields, counts tokens, joins students with exam records, enriches
records from a roster lookup and writes sorted or banded text outputs.
"""

__version__ = "0.1.0"
