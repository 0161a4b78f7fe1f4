"""Text corpus preparation for language-model training.

Most operators take a DataFrame with at least ``doc_id`` (bigint) and ``text`` (string), and process
the full text. ``queries`` applies each operator to a directory of tables. The rest of the library
does not depend on this package.
"""
