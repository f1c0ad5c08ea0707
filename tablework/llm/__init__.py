"""Preparing text corpora for training language models.

Each module holds one operator that works on DataFrames of any size, and a thin job of
``(spark, data_dir)`` that applies it to the ``documents`` or ``embeddings`` table:
``language``, ``simhash``, ``bpe``, ``licences``, ``topk``, ``sharding``, ``mixing``, ``pii``,
``embeddings`` and ``token_files``. The modules ``units``, ``viterbi`` and ``components`` are shared.
"""
