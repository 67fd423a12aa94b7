"""Row-level expressions: strict parsing, text checks and class probabilities."""

import math
import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgauge.columns import PROBABILITY_COLUMNS, RISK_NAMES
from riskgauge.functions.reuse import reusable

MIN_PROBABILITY = 1e-15

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_LEADING_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def timestamp_ntz_literal(value: date | str) -> Column:
    """Return a TIMESTAMP_NTZ literal, ignoring the session time zone. Dates map to midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, values)


@reusable
def finite(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(col_name) < math.inf, F.col(col_name))


def parse_number(text: Column) -> Column:
    """Parse a decimal string, or return null. A plain cast would accept '7d' and 'NaN'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date, or return null if invalid. No time zone is applied."""
    return F.when(
        text.rlike(_LEADING_DATE_PATTERN), text.substr(1, 10).try_cast("date")
    )


def has_text(text: Column) -> Column:
    """Check whether a string contains anything other than Unicode whitespace; null if it is null."""
    return text.rlike(r"\P{IsWhite_Space}")


def select_by_index(index: Column | str, cols: Sequence[Column | str]) -> Column:
    """Return the column at a 0-based index of ``cols``, or null if the index is out of range."""
    return F.get(F.array(*cols), index)


def risk_name(risk_class: Column | str) -> Column:
    """Return the display name of a risk class."""
    return F.get(F.lit(list(RISK_NAMES)), risk_class)


@reusable
def softmax(logits: tuple[str, ...]) -> list[Column]:
    """Return one probability per logit. The maximum logit is subtracted first to avoid overflow."""
    max_logit = F.greatest(*logits)
    weights = [F.exp(F.col(logit) - max_logit) for logit in logits]
    weight_sum = total(weights)
    return [weight / weight_sum for weight in weights]


def arg_max(values: Sequence[Column | str]) -> Column:
    """Return the 0-based index of the maximum value, taking the first on ties."""
    values_array = F.array(*values)
    return (F.array_position(values_array, F.array_max(values_array)) - 1).cast("int")


def log_loss() -> Column:
    """Return -ln of the predicted probability of ``risk_label``, or null if it is not in [0, 1]."""
    label_prob = select_by_index("risk_label", PROBABILITY_COLUMNS)
    return F.when(
        label_prob.between(0, 1), -F.ln(F.greatest(label_prob, F.lit(MIN_PROBABILITY)))
    )


def record(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return F.inline(F.array(*structs))
