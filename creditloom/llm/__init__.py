"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes the full document text.
"""
