"""Build steps that only add or replace columns."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, update_wrapper

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame

Columns = dict[str, Column]


class ColumnStep:
    """Decorator that turns a function returning column expressions into a DataFrame transformation.

    Call the step with a DataFrame, followed by any arguments of the wrapped function::

        parse_dates(records)
        records.transform(parse_dates, ["filed_on"])
    """

    def __init__(self, columns: Callable[..., Columns]):
        self.columns = columns
        update_wrapper(self, columns)

    def __call__(self, df: DataFrame, *args, **kwargs) -> DataFrame:
        return df.withColumns(self.columns(*args, **kwargs))


# Independent steps that can be applied in a single projection.
Layer = tuple[ColumnStep, ...]


def apply_layers(df: DataFrame, layers: Iterable[Layer]) -> DataFrame:
    """Apply the layers in order, each to the output of the previous one."""
    for layer in layers:
        df = df.withColumns(_get_layer_columns(layer, df.sparkSession.sparkContext))
    return df


def layers_through(layers: Sequence[Layer], step: ColumnStep) -> Sequence[Layer]:
    """Return the layers up to and including the one that contains ``step``."""
    return layers[: [step in layer for layer in layers].index(True) + 1]


@lru_cache
def _get_layer_columns(layer: Layer, _context: SparkContext) -> Columns:
    """Build a layer's expressions, cached to avoid repeating many JVM calls per micro-batch."""
    return {name: column for step in layer for name, column in step.columns().items()}
