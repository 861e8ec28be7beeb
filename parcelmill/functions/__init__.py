"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or convert a name to a Column, quoting it so dots are literal."""
    return (
        col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )
