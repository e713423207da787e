"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with the tasks that use it.
"""

from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)
