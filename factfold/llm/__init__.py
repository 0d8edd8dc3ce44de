"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, pack.

Document operators read the ``doc_id`` and ``text`` columns; page operators read ``page_id``,
``url`` and ``html``. Unless an operator documents otherwise:

- other columns are ignored, regardless of their names;
- null text is treated as empty, invalid UTF-8 is treated as U+FFFD, and text is never truncated;
- each input row produces one output row, including duplicate rows and rows with a null id;
- null ids sort last;
- empty input produces empty output.

Results include ``row_hash`` to distinguish rows that share an id (see ``rows``).
"""
