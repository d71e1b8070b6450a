"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  An operator takes a DataFrame and the names of the columns it
reads, ignores every other column (so clashing names cannot disturb it), and returns a new
DataFrame.  The ``run_*`` functions apply an operator to the standard tables of a folder.

The work that needs Python runs on executors over Arrow batches; everything that links rows
(joins, grouping, counting) is left to Spark.  Intermediate tables go to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs only its own tasks.
"""
