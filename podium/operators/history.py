"""Per-couple history features.

A history is the irregular series of one couple's results in one class and
discipline, ordered by event date and then by competition and row, so that
same-day results follow each other in a fixed order.  The features are
running counts, sums, lags and minimums along a history.

The rows are shuffled once, by couple and discipline, and all windows run on
that layout.  Couples with very many results are the exception, so that no task
handles such a history as a whole: for them
the time line is cut into date ranges at approximate quantiles of all
event dates, and every window runs within one (history, range) piece.  A
small table of one row per piece carries what the earlier pieces of the
history hold (rows, sums, the last result, the first date), and is added
back as offsets.  Because the cut points are quantiles of all rows, a piece
holds at most about 1/ranges of all rows even if one couple danced a third
of all competitions.  Same-day results always fall into the same piece.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import text as T

HISTORY_KEYS = ["couple", "skill_class", "discipline"]
HISTORY_ORDER = ["event_date", "competition_id", "row_pos"]
# Columns that the history features are worked out from.
INPUT_COLUMNS = ["competition_id", "row_pos", "couple", "skill_class", "discipline", "event_date", "obtained_points",
                 "obtained_final", "rank"]
# Date ranges the time line is cut into; each window sees one range of one history.
HISTORY_RANGES = 64
# Results that one task may handle at once; couples beyond are cut into date ranges.
LONG_ROWS = 500_000
# Groups of couples whose results are counted to find the long ones.
COUPLE_GROUPS = 1 << 16
# Columns whose earlier values a row is given (lag) or averaged (prior means).
RESULT_COLUMNS = {"obtained_points": "points", "obtained_final": "finals", "rank": "rank"}


def _day(c: str = "event_date") -> Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def date_cuts(rows: DataFrame, ranges: int = HISTORY_RANGES) -> list[int]:
    """Cut points (days since 1970) of the date ranges: approximate quantiles of all dates.

    One partial aggregate over the dates; only the short list of cut points
    reaches the driver.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = rows.agg(F.percentile_approx(_day(), probs, 10_000).alias("cuts")).first()
    return sorted(set(row["cuts"] or [])) if row else []


def _piece(cuts: list[int]) -> Column:
    """Index of the date range of the row: how many cut points lie at or below its date."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]), lambda c: c <= _day()))


def _split_long(rows: DataFrame, long_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of couples that one task can handle, and those of couples with more than ``long_rows`` results.

    Couples are counted in groups by a hash, so only a short list of groups reaches the driver.
    """
    group = F.pmod(F.xxhash64("couple", "discipline"), F.lit(COUPLE_GROUPS))
    counts = rows.groupBy(group.alias("group")).count()
    crowded = [row["group"] for row in counts.where(F.col("count") > long_rows).collect()]
    return (rows.where(~group.isin(crowded)), rows.where(group.isin(crowded))) if crowded else (rows, None)


def _whole_histories(rows: DataFrame) -> DataFrame:
    """The history features, with every history inside one task."""
    # The class comes last, so that one sort also serves the windows over couple and discipline.
    history = Window.partitionBy("couple", "discipline", "skill_class").orderBy(*HISTORY_ORDER)
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    seq = F.row_number().over(history)

    def previous(c: str) -> Column:
        return F.when(seq > 1, F.lag(c).over(history)).otherwise(0)

    def prior_mean(c: str) -> Column:
        return (F.coalesce(F.sum(c).over(before), F.lit(0)) / seq).cast("double")

    class_first = F.min("event_date").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    discipline_first = F.min("event_date").over(Window.partitionBy("couple", "discipline"))
    return rows.repartition("couple", "discipline").withColumns({
        "seq": seq.cast("bigint"),
        "prev_points": previous("obtained_points").cast("bigint"),
        "prev_final": previous("obtained_final").cast("int"),
        "prev_rank": previous("rank").cast("bigint"),
        "first_in_class": (seq == 1).cast("int"),
        "avg_points": prior_mean("obtained_points"),
        "avg_finals": prior_mean("obtained_final"),
        "avg_rank": prior_mean("rank"),
        "participations": (seq - 1).cast("bigint"),
        "days_in_class": F.datediff("event_date", class_first).cast("bigint"),
        "days_since_first": F.datediff("event_date", discipline_first).cast("bigint"),
    })


def add_history_features(rows: DataFrame, ranges: int | None = None, long_rows: int = LONG_ROWS) -> DataFrame:
    """Add seq, lagged results, prior means, counts and day spans.

    With k earlier results, the prior means divide their sum by k + 1: the
    first result of a history contributes a filled-in zero.  Couples with more
    than ``long_rows`` results are cut into date ranges; ``ranges`` cuts all
    histories into that many.  ``rows`` are read more than once.
    """
    if ranges is not None:
        return _histories_by_range(rows, ranges)
    short, long = _split_long(rows, long_rows)
    out = _whole_histories(short)
    return out if long is None else out.unionByName(_histories_by_range(long, HISTORY_RANGES))


def add_all_features(rows: DataFrame, long_rows: int = LONG_ROWS) -> DataFrame:
    """Add the history features and the figures of the class directly below."""
    short, long = _split_long(rows, long_rows)
    out = _whole_previous_class(_whole_histories(short))
    return out if long is None else out.unionByName(previous_class_stats(_histories_by_range(long, HISTORY_RANGES)))


def _histories_by_range(rows: DataFrame, ranges: int) -> DataFrame:
    """The history features, with every history cut into date ranges."""
    pieces = rows.withColumn("_piece", _piece(date_cuts(rows, ranges)))
    local = Window.partitionBy(*HISTORY_KEYS, "_piece").orderBy(*HISTORY_ORDER)
    before_local = local.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {"_lseq": F.row_number().over(local)}
    for c, short in RESULT_COLUMNS.items():
        local_cols[f"_lag_{short}"] = F.lag(c).over(local)
        local_cols[f"_sum_{short}"] = F.coalesce(F.sum(c).over(before_local), F.lit(0))
    with_local = pieces.withColumns(local_cols)

    # One row per piece: its rows, sums, last result and first date.
    last = F.max_by(F.struct(*[F.col(c).alias(s) for c, s in RESULT_COLUMNS.items()]),
                    F.struct(*[F.col(c) for c in HISTORY_ORDER]))
    per_piece = pieces.groupBy(*HISTORY_KEYS, "_piece").agg(
        F.count("*").alias("_rows"), F.min("event_date").alias("_first_day"), last.alias("_last"),
        *[F.sum(c).alias(f"_total_{s}") for c, s in RESULT_COLUMNS.items()])
    earlier = Window.partitionBy(*HISTORY_KEYS).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = {"_offset": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
                   "_history_first": F.min("_first_day").over(Window.partitionBy(*HISTORY_KEYS)),
                   "_discipline_first": F.min("_first_day").over(Window.partitionBy("couple", "discipline")),
                   "_prev_last": F.lag("_last").over(Window.partitionBy(*HISTORY_KEYS).orderBy("_piece"))}
    for s in RESULT_COLUMNS.values():
        prefix_cols[f"_before_{s}"] = F.coalesce(F.sum(f"_total_{s}").over(earlier), F.lit(0))
    prefix = per_piece.withColumns(prefix_cols).drop("_rows", "_first_day", "_last",
                                                     *[f"_total_{s}" for s in RESULT_COLUMNS.values()])

    # A category that does not split has a null class, and its rows keep their history too.
    keys = [*HISTORY_KEYS, "_piece"]
    prefix = prefix.withColumnsRenamed({c: f"_key_{c}" for c in keys})
    joined = with_local.join(prefix, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys]))
    seq = F.col("_offset") + F.col("_lseq")

    def previous(short: str) -> Column:
        return F.when(F.col("_lseq") > 1, F.col(f"_lag_{short}")).otherwise(
            F.coalesce(F.col("_prev_last")[short], F.lit(0)))

    def prior_mean(short: str) -> Column:
        return (F.col(f"_before_{short}") + F.col(f"_sum_{short}")) / seq

    out = joined.withColumns({
        "seq": seq.cast("bigint"),
        "prev_points": previous("points").cast("bigint"),
        "prev_final": previous("finals").cast("int"),
        "prev_rank": previous("rank").cast("bigint"),
        "first_in_class": (seq == 1).cast("int"),
        "avg_points": prior_mean("points").cast("double"),
        "avg_finals": prior_mean("finals").cast("double"),
        "avg_rank": prior_mean("rank").cast("double"),
        "participations": (seq - 1).cast("bigint"),
        "days_in_class": F.datediff("event_date", "_history_first").cast("bigint"),
        "days_since_first": F.datediff("event_date", "_discipline_first").cast("bigint"),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def last_day_per_class(history: DataFrame) -> DataFrame:
    """One row per history: the first result of its last competition day.

    ``max_by`` over (date, -competition, -row) picks it in a single
    aggregate, with no sort of the history.
    """
    order = F.struct(F.col("event_date"), -F.col("competition_id"), -F.col("row_pos"))
    pick = F.max_by(F.struct("event_date", "participations", "days_in_class"), order)
    out = history.groupBy(*HISTORY_KEYS).agg(pick.alias("_last"))
    return out.select(*HISTORY_KEYS, "_last.event_date", "_last.participations", "_last.days_in_class")


def _whole_previous_class(history: DataFrame) -> DataFrame:
    """What ``previous_class_stats`` adds, with all classes of a couple and discipline inside one task."""
    both = Window.partitionBy("couple", "discipline")
    day = F.struct("event_date", -F.col("competition_id"), -F.col("row_pos"), "participations", "days_in_class")
    lasts = {c: F.max(F.when(F.col("skill_class") == c, day)).over(both) for c in T.CLASS_LADDER[:-1]}
    below = T.previous_level(F.col("skill_class"))
    last = F.coalesce(*[F.when(below == c, F.col(f"_last_{c}")) for c in lasts])
    return history.withColumns({f"_last_{c}": x for c, x in lasts.items()}).withColumns({
        "prev_participations": F.coalesce(last["participations"], F.lit(0)).cast("bigint"),
        "days_in_prev_class": F.coalesce(last["days_in_class"], F.lit(0)).cast("bigint"),
    }).drop(*[f"_last_{c}" for c in lasts])


def previous_class_stats(history: DataFrame) -> DataFrame:
    """Add prev_participations and days_in_prev_class from the class directly below.

    They come from the couple's last day in that class, whenever it was;
    a couple that never danced the class below gets zeros.
    """
    last = last_day_per_class(history).select(
        "couple", F.col("skill_class").alias("prev_class"), "discipline",
        F.col("participations").alias("prev_participations"),
        F.col("days_in_class").alias("days_in_prev_class"))
    with_prev = history.withColumn("prev_class", T.previous_level(F.col("skill_class")))
    joined = with_prev.join(last, ["couple", "prev_class", "discipline"], "left")
    return joined.withColumns({
        "prev_participations": F.coalesce("prev_participations", F.lit(0)).cast("bigint"),
        "days_in_prev_class": F.coalesce("days_in_prev_class", F.lit(0)).cast("bigint"),
    }).drop("prev_class")


def history_rows(results: DataFrame) -> DataFrame:
    """Results that can take part in a history: couple and date known."""
    return results.filter(F.col("couple").isNotNull() & F.col("event_date").isNotNull())
