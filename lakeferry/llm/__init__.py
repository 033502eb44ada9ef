"""Prepare text corpora for language model training. Nothing else in lakeferry depends on this.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null
text is treated as empty, rows with null or duplicate ids are processed normally, and empty input
produces empty output. Other columns are never inspected. When an operator passes them through, its
output columns overwrite any input columns with the same name.
"""
