"""Column expressions: site name rules, grades, periods and text masks."""

from curricula.functions import rules, text

__all__ = ["rules", "text"]
