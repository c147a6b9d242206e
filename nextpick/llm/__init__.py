"""Text corpus preprocessing for language-model training, from crawled pages to packed token sequences.

In addition to numpy and pyarrow, executors need ``xxhash``, ``zstandard`` and ``tokenizers``.
"""
