"""Handling of malformed input lines.

Every ``check_*`` function in the library keeps all input rows and adds the parsed columns and a
``verdict``: either ``ok`` or the rejection reason. A :class:`RejectPolicy` then filters out the
invalid rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from tallymeans.errors import BadInputError

OK = "ok"


def with_parsed(lines: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, which would reparse a line for
    every predicate on the result. Catalyst cannot push these filters below a generator.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return lines.select("*", inline(array(record)))


@dataclass(frozen=True)
class RejectPolicy:
    """Skip invalid lines, writing them to a new table at ``quarantine`` if it is set.

    With ``strict``, an invalid line raises :class:`BadInputError` instead and nothing is written.
    """

    quarantine: str | None = None
    strict: bool = False

    def screen(self, checked_df: DataFrame, parsed_columns: Sequence[str]) -> DataFrame:
        """Eagerly apply the policy to invalid rows and return the valid rows without ``verdict``.

        Quarantined rows keep every column except ``parsed_columns``.
        """
        is_valid = col("verdict") == OK
        rejected_df = checked_df.filter(~is_valid).drop(*parsed_columns)
        if self.strict:
            if (example := rejected_df.first()) is not None:
                raise BadInputError(f"unusable line: {example.asDict()}")
        elif self.quarantine:
            rejected_df.write.parquet(self.quarantine)
        return checked_df.filter(is_valid).drop("verdict")


SKIP_REJECTS = RejectPolicy()
