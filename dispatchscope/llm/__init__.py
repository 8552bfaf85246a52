"""Preparation of text for language-model training: cleaning, de-duplication,
mixing and tokenization of documents and web pages as Spark jobs.

Every operator takes and returns DataFrames and names its columns by argument.
Its ``run_*`` function applies it with production parameters to a table stored
as ``{root}/documents.parquet`` or ``{root}/pages.parquet``.
"""
