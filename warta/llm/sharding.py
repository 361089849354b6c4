"""Uniform shuffle of rows into shards whose sizes are exact.

Row counts differ by one at most between shards, and every assignment of rows
to shards that keeps those counts is equally likely.  The shuffle has the three
steps of a communication-matrix shuffle:

1. Draw how many rows each source partition sends to each shard.  The counts
   follow the multivariate hypergeometric distribution with exact totals on
   both sides, so they are those of a uniform permutation.
2. Permute each source partition locally and cut it by those counts.
3. Exchange, and permute again inside each shard.

Only identifiers move.  Everything on the rows is a DataFrame expression; the
driver sees one row count for each source partition and draws the matrix.
"""

from __future__ import annotations

import itertools
import json
import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.llm.common import checkpointed


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, drawn without replacement from an urn.

    Inverts the distribution outwards from its mode, so the work grows with the
    standard deviation and counts of any size are fine.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode)
                    - log_choose(good + bad, drawn))
    left = rng.random() - peak
    below = above = mode
    p_below = p_above = peak
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= ((good - above) * (drawn - above)
                        / ((above + 1) * (bad - drawn + above + 1)))
            above += 1
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= (below * (bad - drawn + below)
                        / ((good - below + 1) * (drawn - below + 1)))
            below -= 1
            left -= p_below
            if left <= 0:
                return below
    return mode


def communication_matrix(sources: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows that each source sends to each shard; shard totals differ by one at most."""
    rng = random.Random(seed)
    total = sum(sources)
    open_rows = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = []
    for size in sources:
        row, pool = [], sum(open_rows)
        for s, capacity in enumerate(open_rows):
            n = hypergeometric(rng, capacity, pool - capacity, size)
            row.append(n)
            pool -= capacity
            size -= n
            open_rows[s] -= n
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Pass identifiers, not texts: the rows are kept in the checkpoint folder and
    then exchanged.  Nulls and repeated rows are shuffled like any other rows;
    columns named ``shard`` or ``slot`` are replaced.  An empty input gives no
    rows.  There are as many source partitions as the session has shuffle
    partitions.
    """
    spark = df.sparkSession
    n_sources = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = F.struct(*(c for c in df.columns if c not in ("shard", "slot"))).alias("row")
    # From here on a row keeps its number, and so its place, whatever is recomputed.
    rows = checkpointed(df.select(own, F.monotonically_increasing_id().alias("id")))
    rows = rows.withColumn("source", _bucket("id", seed, n_sources))

    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    sources = sorted(counts)
    matrix = communication_matrix([counts[s] for s in sources], n_shards, seed)
    sent = json.dumps([{"source": s, "ends": list(itertools.accumulate(row))}
                       for s, row in zip(sources, matrix)])
    cuts = spark.range(1).select(F.inline(F.from_json(
        F.lit(sent), "array<struct<source:bigint,ends:array<bigint>>>")))

    local = Window.partitionBy("source").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id")
    placed = (rows.withColumn("n", F.row_number().over(local))
              .join(cuts, "source")
              .select("row", "id", F.size(F.filter("ends", lambda end: end < F.col("n")))
                      .alias("shard")))

    # A shard is permuted in parts, so that no task sorts a whole shard.
    placed = placed.withColumn("part", _bucket("id", seed + 2, 4 * -(-n_sources // n_shards)))
    parts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part")
    parts = parts.select("shard", "part",
                         (F.sum("count").over(before) - F.col("count")).alias("first"))
    again = (Window.partitionBy("shard", "part")
             .orderBy(F.xxhash64("id", F.lit(seed + 3)), "id"))
    return (placed.withColumn("n", F.row_number().over(again))
            .join(parts, ["shard", "part"])
            .select("row.*", "shard", (F.col("first") + F.col("n") - 1).alias("slot")))


def _bucket(column: str, seed: int, n: int) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(n).cast("long"))
