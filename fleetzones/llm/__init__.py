"""Operators that prepare a text corpus for training language models. See README.md in this package for the list.

Each operator first selects its fixed input columns (`doc_id`, `text`, ...), so extra columns never cause name clashes.
"""

from fleetzones.session import register_pickle_by_value

register_pickle_by_value(__name__)
