"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own interface; ``jobs`` binds them to a folder of tables.  Python
parts run as Arrow batches inside Spark tasks and work through bounded slices of whole texts.
"""
