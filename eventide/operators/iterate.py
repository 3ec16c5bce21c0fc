"""Feedback loops: apply a step and feed back the rows that pass a test.

Each round is a DataFrame step over the rows still in the loop. The rows every round
emits are unioned, and the lineage of the feedback set is cut with a reliable
``checkpoint()`` every few rounds (into ``spark.checkpoint.dir``), so a long loop neither
grows its plan without bound nor recomputes earlier rounds after a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


def iterate_until(seed: DataFrame, step: Callable[[DataFrame], DataFrame], feed_back: Column,
                  max_rounds: int, emit: str = "every_step", checkpoint_every: int = 5) -> DataFrame:
    """Run ``step`` on ``seed``, then again on the rows satisfying ``feed_back``, and so on.

    ``emit="every_step"`` returns every round's output with a 1-based ``round`` column;
    ``emit="exits"`` returns only rows that leave the loop (fail ``feed_back``). If rows are
    still looping after ``max_rounds``, an error is raised.
    """
    checkpoint_root(seed.sparkSession)
    current, outputs = seed, []
    for r in range(1, max_rounds + 1):
        out = step(current).withColumn("round", F.lit(r))
        if r % checkpoint_every == 0:
            out = out.checkpoint(eager=True)
        loop = out.where(feed_back)
        outputs.append(out if emit == "every_step" else out.where(~feed_back))
        if loop.limit(1).count() == 0:
            break
        current = loop.drop("round")
    else:
        raise RuntimeError(f"rows are still in the loop after {max_rounds} rounds")
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result
