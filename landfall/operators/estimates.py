"""Expected values of rows, learned from the other rows of groups that they belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of this type are exact, so neither the order of rows nor what is taken off again shows in them.
EXACT = "decimal(24,12)"


def means_of_others(rows: DataFrame, value: Column, levels: Sequence[Column], alike: Sequence[str], name: str, weight: float = 10.0) -> DataFrame:
    """Add ``name``: the mean ``value`` to expect of a row, from rows that differ from it in ``alike`` columns.

    ``levels`` are the attributes that groups are made by, most telling first: the
    first group shares one, the next two, and so on. Each mean is drawn towards that
    of the wider group as if ``weight`` more rows had it, so small groups say
    little. A NULL ``value`` teaches nothing, and its row gets a mean all the same;
    the mean is 0 where no other row has a value. Values must stay below 10**12.
    NULL attributes make groups of their own.
    """
    # Hashes are never NULL, and short however long the attributes are.
    keys = [f"_level{k}" for k in range(len(levels) + 1)]
    hashes = {key: F.xxhash64(F.lit(k), *[part for level in levels[:k] for part in (level.isNull(), level)]) for k, key in enumerate(keys)}
    same = F.xxhash64(*[part for c in alike for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])
    marked = rows.withColumns({**hashes, "_alike": same})
    groups = marked.groupBy(*keys, "_alike").agg(F.count(value).alias("_n"), F.coalesce(F.sum(value.cast(EXACT)), F.lit(0)).alias("_sum"))

    # Wider groups are added up from narrower ones, and each narrower one is given the figures of those it is in.
    cells = [groups]
    for k in reversed(range(len(keys))):
        cells.append(cells[-1].groupBy(*keys[: k + 1]).agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")))
    known = None
    for k, cell in enumerate(reversed(cells[1:])):
        named = cell.withColumnsRenamed({"_n": f"_n{k}", "_sum": f"_sum{k}"})
        known = named if known is None else named.join(known, keys[:k])

    mean = F.lit(0.0)
    for k in range(len(keys)):
        others, total = F.col(f"_n{k}") - F.col("_n"), (F.col(f"_sum{k}") - F.col("_sum")).cast("double")
        drawn = F.lit(weight if k else 0.0)
        mean = F.when(others > 0, (total + drawn * mean) / (others + drawn)).otherwise(mean)
    means = groups.join(known, keys).select(*keys, "_alike", mean.alias(name))
    return marked.join(means, [*keys, "_alike"]).select(*rows.columns, name)
