"""Column-level helpers shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tillroll.functions.numeric import (
    half_up_div,
    half_up_div_decimal,
    percent_of,
)
from tillroll.functions.predicates import (
    column_kind,
    is_missing,
)
