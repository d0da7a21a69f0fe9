"""Prepare a text corpus for training a language model: clean, deduplicate, score and pack it.

Every text operator takes a DataFrame of documents with an integer `doc_id` and a `text` column.
Unless its docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- a null `doc_id` is a valid ID, and rows with the same ID but different text are distinct
  documents;
- rows with the same ID and text count as one document, and each row receives its result;
- empty input produces empty output;
- other columns are never read, regardless of name. Filters pass them through unchanged, except
  that filters which remove lines keep an `n_chars` column in sync with the text length.

Nothing else in the library imports this package.
"""

from sortroom.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)
