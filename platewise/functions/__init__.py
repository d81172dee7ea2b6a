"""Column expressions built only from Spark's built-in functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    It cannot do that with a generator.
    """
    return F.explode(F.array(expr))
