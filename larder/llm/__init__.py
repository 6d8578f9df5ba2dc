"""Operators that prepare text for training language models, each over whole tables.

Near-duplicate removal, benchmark decontamination, licence recognition, language and quality
classification, boilerplate lines, chat rendering, token files, sequence packing and vector search.
``queries`` applies each to stored tables; nothing else in the library depends on this package.
"""
