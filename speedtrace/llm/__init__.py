"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over DataFrames and the job that applies it to a folder of stored tables.
"""
