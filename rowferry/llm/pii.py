"""Finding personal data by weak supervision. It uses only built-in functions.

Patterns propose candidates, and six labelers vote on each: two on its form, two by gazetteers and two by its
context. How far each can be trusted is learned from the votes on the whole corpus, and the classifier trained from
that decides. Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are *base*
spans: they are always reported, and a further span that overlaps one is not.

A null or empty text has no spans. Texts of any length are read whole. Every input row gives one output row, also
if its id is null or it repeats another row.
An empty table gives an empty result, and further columns, whatever their names, do no harm.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.corpus import select_id_and_text
from rowferry.llm.pii_kinds import (
    PII_KINDS,
    NON_PII_CUES,
    UNITS,
    PiiKind,
    regex_alternation,
)
from rowferry.llm.weak_supervision import FOR, fit_label_model, vote
from rowferry.session import stage_as_table

# The labelers, with how often each is assumed to be right before the corpus has been seen.
LABELER_ACCURACIES = {
    "form": 0.95,
    "dummy": 0.98,
    "listed_head": 0.7,
    "listed_tail": 0.9,
    "cue_before": 0.97,
    "cue_after": 0.9,
}
# What the classifier sees beside the votes, with the number of values of each.
FEATURE_CARDINALITIES = {"length_class": 4, "opens_sentence": 2, "stands_alone": 2}

_CONTEXT_CHARS = 48


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id and its ``spans``, ordered by start and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``base``, and the classifier's
    ``probability``, which exceeds ``threshold`` unless the span is a base span.
    """
    candidates = stage_as_table(
        _generate_candidates(select_id_and_text(docs, id_column, text_column))
    )
    model = fit_label_model(
        candidates.where(F.isnotnull("kind")),
        len(PII_KINDS),
        LABELER_ACCURACIES,
        FEATURE_CARDINALITIES,
    )

    has_base_kind = F.get(F.lit([kind.base for kind in PII_KINDS]), "kind")
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "kind").orderBy("place")
    )
    spans = (
        candidates.repartition("row")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
    )
    spans = spans.withColumns(
        {
            "base": has_base_kind & (F.col("form") == FOR),
            "probability": model.probability(),
        }
    )
    added = ~has_base_kind & (F.col("probability") > threshold) & ~_overlaps_base()
    spans = spans.withColumn("reported", F.col("base") | added)

    def named(span: Column) -> Column:
        kind = F.get(F.lit([kind.name for kind in PII_KINDS]), span["kind"]).alias(
            "kind"
        )
        return F.struct(
            kind,
            *(
                span[name].alias(name)
                for name in ("start", "end", "base", "probability")
            ),
        )

    found = F.collect_list(
        F.when(
            F.col("reported"), F.struct("start", "kind", "end", "base", "probability")
        )
    )
    per_row = spans.groupBy("row", "id").agg(
        F.transform(F.sort_array(found), named).alias("spans")
    )
    return per_row.select(F.col("id").alias(id_column), "spans")


def _generate_candidates(texts: DataFrame) -> DataFrame:
    """One row per candidate with its votes and features, and one of nulls for a text that has none."""
    hints = {
        hint: f"hint{index}"
        for index, hint in enumerate(dict.fromkeys(kind.hint for kind in PII_KINDS))
    }
    hinted = texts.select(
        "id",
        "text",
        F.monotonically_increasing_id().alias("row"),
        *(F.col("text").rlike(hint).alias(name) for hint, name in hints.items()),
    )
    by_kind = [
        F.when(
            F.col(hints[kind.hint]) & F.col("text").rlike(kind.pattern),
            _extract_matches(index, kind),
        ).otherwise(F.array())
        for index, kind in enumerate(PII_KINDS)
    ]
    listed = hinted.select(
        "id", "row", F.posexplode_outer(F.concat(*by_kind)).alias("place", "candidate")
    )
    return listed.select("id", "row", "place", "candidate.*")


def _extract_matches(index: int, kind: PiiKind) -> Column:
    """The matches of one kind, in order. Each tells its ``length`` and that of the ``gap`` since the last."""
    gaps = F.split("text", kind.pattern)
    values = F.regexp_extract_all("text", F.lit(kind.pattern), 0)
    matches = F.arrays_zip(
        *alias_columns(value=values, before=gaps, after=F.slice(gaps, 2, 2**30))
    )

    def judge(match: Column) -> Column:
        value = match["value"]
        before = F.right(match["before"], F.lit(_CONTEXT_CHARS))
        after = F.left(match["after"], F.lit(_CONTEXT_CHARS))
        place = alias_columns(
            kind=F.lit(index), gap=F.length(match["before"]), length=F.length(value)
        )
        return F.struct(
            *place,
            *_build_vote_columns(kind, value, before, after),
            *_build_feature_columns(value, before, after),
        )

    return F.transform(
        F.filter(matches, lambda match: F.isnotnull(match["value"])), judge
    )


def _build_vote_columns(
    kind: PiiKind, value: Column, before: Column, after: Column
) -> list[Column]:
    def matches(pattern: str | None) -> Column:
        return value.rlike(pattern) if pattern else F.lit(False)

    def follows(words: list[str], gap: int) -> Column:
        return (
            before.rlike(
                rf"(?iU)\b{regex_alternation(words)}\b\W*+(?:\w++\W++){{0,{gap}}}\z"
            )
            if words
            else F.lit(False)
        )

    def precedes(words: list[str]) -> Column:
        return (
            after.rlike(rf"(?iU)^\W*+{regex_alternation(words)}\b")
            if words
            else F.lit(False)
        )

    form = kind.form(value) if kind.form else F.lit(None).cast("boolean")
    return alias_columns(
        form=vote(form, ~form),
        dummy=vote(F.lit(False), matches(kind.dummy)),
        listed_head=vote(matches(kind.listed_head), F.lit(False)),
        listed_tail=vote(matches(kind.listed_tail), matches(kind.listed_other)),
        cue_before=vote(
            follows(kind.cues_before.split(), kind.cue_gap), follows(NON_PII_CUES, 1)
        ),
        cue_after=vote(precedes(kind.cues_after.split()), precedes(UNITS)),
    )


def _build_feature_columns(
    value: Column, before: Column, after: Column
) -> list[Column]:
    return alias_columns(
        length_class=F.least(
            F.length(value) / 8, F.lit(FEATURE_CARDINALITIES["length_class"] - 1)
        ).cast("int"),
        opens_sentence=before.rlike(r"(?:^|[.!?\n])\s*\z").cast("int"),
        stands_alone=(~before.rlike(r"\S\z") & ~after.rlike(r"^\S{2}")).cast("int"),
    )


def _overlaps_base() -> Column:
    in_text = Window.partitionBy("row")
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(in_text.orderBy("start"))
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        in_text.orderBy(F.desc("start"))
    )
    return F.coalesce(
        (reach > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
