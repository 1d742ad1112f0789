"""Operations that turn a raw text corpus into training data for language models.

Every module works on a table with an integer id and a text column, runs as
Spark jobs whose tasks see a bounded slice of the corpus at a time, and keeps
intermediate tables in the shared folder named by ``spark.checkpoint.dir``.
"""
