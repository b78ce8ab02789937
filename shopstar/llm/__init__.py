"""Training-data operators: clean, deduplicate, tokenize, pack and search text corpora on Spark.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a folder. Nothing outside this subpackage imports it.
"""
