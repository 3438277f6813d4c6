"""Preparing a text corpus for language-model training.

Every operator takes DataFrames with at least ``doc_id`` and ``text`` and looks
at nothing else, so other columns, whatever their names, do no harm.  A null
text counts as an empty one.  The functions ending in ``_report`` run an operator
over the stored ``documents`` table and digest its output to one row per document.
"""
