"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in gridcast depends on this package. See ``README.md`` in this directory for the available operators.
"""

from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)
