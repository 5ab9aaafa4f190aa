"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of a data
folder. Code that runs inside tasks is shipped with the job, so executors need no installation.
"""

from lakeprep.shipping import ship_by_value

ship_by_value(__name__)
