"""Operations of a training-data pipeline for language models.

Each module holds one operation on a corpus of documents; ``queries`` applies
them to the tables of a folder.  Nothing outside this package imports it.
"""
