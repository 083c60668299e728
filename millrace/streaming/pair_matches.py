"""Two-row pattern matching on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import interval
from millrace.operators.patterns import PairPattern
from millrace.streaming.event_time import WatermarkAdvance


def emit_finalized_matches(
    advance: WatermarkAdvance, pattern: PairPattern
) -> DataFrame:
    """Return the matches finalized by this watermark advance. Each match is emitted exactly once.

    Rows are buffered until no earlier row can arrive. After that, each group retains only its last row,
    and only while it is unmatched and a match could still arrive within the pattern's time limit.
    """
    is_final = advance.passed(pattern.time)
    pairs = advance.shared(pattern.matches_and_open_ends(advance.rows.where(is_final)))
    partial_matches = pairs.where("second IS NULL").select(*pattern.by, "first.*")
    unexpired = partial_matches.where(
        ~advance.passed(F.col(pattern.time) + interval(pattern.within))
    )
    advance.hold(advance.rows.where(~is_final).unionByName(unexpired))
    return pairs.where("second IS NOT NULL")
