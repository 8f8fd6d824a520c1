"""Column expressions shared by the operators."""

from cuewise.functions.draws import uniform_draw
from cuewise.functions.ordinals import line_ordinal
from cuewise.functions.text import comma_to_space, contains_phrase, tokens

__all__ = ["uniform_draw", "line_ordinal", "comma_to_space", "contains_phrase", "tokens"]
