"""An exact edit-distance join that avoids comparing all pairs.

If a string is split into ``edits + 1`` segments, any string within ``edits`` of it must contain one segment unchanged,
near the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are therefore compared only in the bucket
of a shared segment. With that segment removed, the remainders are still within ``edits``, so an oversized bucket,
such as that of a common first name, is split recursively by the same rule without missing any pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, all_not_null
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import attach, anti_join
from rowferry.operators.numbering import with_group_aggregate
from rowferry.session import stage_as_table

# Rows with identical text are salted into groups of about this size, to spread their pairs over many tasks.
_COPIES_PER_SALT = 100


def find_similar_pairs(
    rows: DataFrame, identity: str, block: str, text: str, edits: int, crowd: int = 32
) -> DataFrame:
    """Return all pairs of rows with the same blocking key ``block`` whose ``text`` is within edit distance ``edits``.

    Each pair has the two rows as structs ``a`` and ``b``, with the lower ``identity`` first, and their
    ``distance``. A bucket is split further while it would give each string more than ``crowd`` candidates.
    """
    rows = rows.where(all_not_null([block, text])).select(
        *alias_columns(block=block, text=text, row=F.struct("*"))
    )
    rows = with_group_aggregate(rows, ["block", "text"], F.count("*"), "copies")
    salt = F.pmod(
        F.hash(F.col("row")[identity]), F.ceil(F.col("copies") / _COPIES_PER_SALT)
    )
    rows = stage_as_table(rows.withColumn("lane", salt))

    salts_df = rows.select(
        "block", F.col("text").alias("other"), "lane", "copies"
    ).distinct()
    exact_df = salts_df.where("copies > 1").withColumns(
        {"text": F.col("other"), "distance": F.lit(0)}
    )
    fuzzy_df = attach(
        _find_similar_texts(rows.select("block", "text").distinct(), edits, crowd),
        salts_df,
        ["block", "other"],
    )
    left_df = attach(
        rows.select("block", "text", "row"),
        union_by_name([fuzzy_df, exact_df]),
        ["block", "text"],
        "inner",
    )
    right_df = rows.select("block", "lane", *alias_columns(other="text", partner="row"))
    pairs_df = attach(left_df, right_df, ["block", "other", "lane"], "inner")
    is_ordered = F.col("row")[identity] < F.col("partner")[identity]
    return pairs_df.where(is_ordered | (F.col("distance") > 0)).select(
        F.when(is_ordered, F.col("row")).otherwise(F.col("partner")).alias("a"),
        F.when(is_ordered, F.col("partner")).otherwise(F.col("row")).alias("b"),
        "distance",
    )


def _find_similar_texts(texts: DataFrame, edits: int, crowd: int) -> DataFrame:
    """Return each pair of distinct strings in a block that are within edit distance ``edits``, exactly once."""
    # Each string is indexed by its own length, and also probes for strings up to ``edits`` characters shorter.
    roles = [(False, 0), *((True, length_diff) for length_diff in range(edits + 1))]
    role_cols = F.inline(
        F.array(
            *(
                F.struct(*alias_columns(seeks=F.lit(s), surplus=F.lit(n)))
                for s, n in roles
            )
        )
    )
    entries = texts.select(
        "block", "text", F.col("text").alias("rest"), role_cols
    ).where("length(text) >= surplus")
    entries = entries.withColumn(
        "bucket", F.xxhash64("block", F.length("text") - F.col("surplus"))
    )

    finished_dfs = []
    while True:
        entries = _bucket_by_segment(entries, edits)
        smaller_side_count = F.least(F.count_if("seeks"), F.count_if(~F.col("seeks")))
        splittable_df = entries.where(F.length("rest") - F.col("surplus") > edits)
        bucket_sizes_df = splittable_df.groupBy("bucket").agg(
            smaller_side_count.alias("size")
        )
        oversized_df = stage_as_table(bucket_sizes_df.where(F.col("size") > crowd))
        if oversized_df.isEmpty():
            return _verify_candidates(union_by_name([*finished_dfs, entries]), edits)
        finished_dfs.append(anti_join(entries, oversized_df, "bucket"))
        entries = stage_as_table(
            attach(entries, oversized_df, "bucket", "left_semi").distinct()
        )


def _bucket_by_segment(entries: DataFrame, edits: int) -> DataFrame:
    """Explode each entry into one sub-bucket per segment and, for probe entries, per possible segment position."""
    segment = F.col("piece")
    length_diff = F.col("surplus")
    shift = F.col("shift")
    remaining_edits = edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - remaining_edits),
        F.least(segment, length_diff + remaining_edits),
    )
    segments_df = entries.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(edits)))
    )
    segments_df = segments_df.withColumn(
        "shift", F.explode(F.when(F.col("seeks"), shifts).otherwise(F.lit([0])))
    )

    indexed_length = F.length("rest") - length_diff
    start, end = (
        F.floor(indexed_length * index / (edits + 1)).cast("int") + shift
        for index in (segment, segment + 1)
    )
    return segments_df.where((start >= 0) & (end <= F.length("rest"))).select(
        "block",
        "text",
        "seeks",
        "surplus",
        F.xxhash64("bucket", segment, F.substr("rest", start + 1, end - start)).alias(
            "bucket"
        ),
        F.concat(F.substr("rest", F.lit(1), start), F.substr("rest", end + 1)).alias(
            "rest"
        ),
    )


def _verify_candidates(entries: DataFrame, edits: int) -> DataFrame:
    indexed_df = entries.where("NOT seeks").select(
        "bucket", "block", F.col("text").alias("other")
    )
    candidates_df = attach(
        entries.where("seeks"), indexed_df, ["bucket", "block"], "inner"
    ).where("surplus > 0 OR text < other")
    scored_df = candidates_df.select(
        "block",
        "text",
        "other",
        F.levenshtein("text", "other", edits).alias("distance"),
    )
    return scored_df.where("distance > 0").distinct()
