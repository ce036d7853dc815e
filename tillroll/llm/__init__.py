"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame of
documents in, a DataFrame out) and, at its end, the job that applies it to
the ``documents`` table under a base folder.
"""

from tillroll.session import ship_by_value

ship_by_value(__name__)
