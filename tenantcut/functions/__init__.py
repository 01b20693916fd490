"""Column-level helpers shared by the operators."""

from tenantcut.functions.columns import as_text, is_true, predicate, typed_lit

__all__ = ["as_text", "is_true", "predicate", "typed_lit"]
