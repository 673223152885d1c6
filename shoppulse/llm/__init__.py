"""Preparing text corpora for language-model training.

Each module holds one operator with a general ``DataFrame`` interface and a
thin job over a folder of tables (``documents``, ``pages``, ``benchmark``,
``labels``).  Nothing else in the library imports this subpackage.
"""
