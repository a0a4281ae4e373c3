"""Jobs that prepare text, web pages and embeddings for training language models.

Nothing else in the package imports this subpackage.
"""
