"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of texts, reads only the columns it is
told to use (others may have any name) and returns one defined result for
missing, empty, repeated and very long texts.  Ready-made queries over a
folder of tables are in ``strata.llm.queries``.
"""
