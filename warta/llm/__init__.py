"""Operators that prepare web-scale text for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``warta.llm.jobs`` applies them to the tables of a folder.
"""
