"""Link misspelled, abbreviated and truncated street names to known streets.

There are no labels for such names, so training is self-supervised. Street names from tickets with a known street are
corrupted to mimic officers' errors, and the model learns to pick the original among similar names in the borough. It
combines spelling features with three context signals from other tickets and the map: whether the candidate is ticketed
in this precinct, whether it co-occurs with this cross street, and whether it has this house number.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.locations import is_camera
from curbtally.functions.names import (
    extract_digits,
    street_key,
    tidy_name,
    strip_last_word,
)
from curbtally.functions.text import null_to_empty
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import (
    checkpoint,
    evaluate_once,
    prepare_lookup_side,
    checkpoint_with_metrics,
    materialize_as_parquet,
)
from curbtally.operators.similarity import edit_distance_join
from curbtally.plans.matching import SegmentMatcher, get_known_streets
from curbtally.plans.recovery import MAX_EDIT_DISTANCE, normalize_segment_names
from curbtally.plans.segments import read_segments
from curbtally.plans.tickets import CLEAN_TICKET_COLUMNS, STREET_KEY, read_clean_tickets

log = logging.getLogger(__name__)

SAMPLES_PER_STREET = 12

# A mention is a normalized street name plus its context. Tickets with the same mention get the same link.
_CONTEXT_COLUMNS = ["precinct", "cross_street", "number"]
_SPELLING_KEY = ["written", "borocode"]
_MENTION_KEY = [*_SPELLING_KEY, *_CONTEXT_COLUMNS]
# Maps each ticket count column to the context columns it is grouped by, in addition to the street key.
_FREQUENCY_KEYS = {
    "overall": [],
    "in_precinct": ["precinct"],
    "at_cross_street": ["cross_street"],
}
_MISSING_NUMBER = 0
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class LinkingResult:
    """The linked tickets and the model's accuracy on corrupted names of held-out streets.

    A name with no candidates counts as incorrect.
    """

    links: DataFrame
    accuracy: float | None


def link_streets(
    tickets: DataFrame,
    segments: DataFrame,
    min_confidence: float = 0.5,
    lessons_per_street: int | None = SAMPLES_PER_STREET,
) -> LinkingResult:
    """Add ``linked_street``, ``confidence`` and ``physicalid`` to every clean ticket with an unknown street.

    A name that matches exactly after normalization is linked with confidence 1. ``linked_street`` is null if no
    candidate reaches ``min_confidence``; ``physicalid`` is also null if the linked street lacks the house number.
    Camera tickets are excluded because their street fields do not hold a name.

    The model is trained on about ``lessons_per_street`` tickets per known street, or on all of them if it is None.
    Frequency features are always computed from all tickets.
    """
    officer_tickets = _add_context_columns(tickets)
    known_streets, usage, matcher = run_concurrently(
        tickets.sparkSession,
        lambda: checkpoint(
            get_known_streets(segments)
            .filter("street != ''")
            .withColumn("truth", tidy_name("street"))
        ),
        lambda: checkpoint(
            officer_tickets.groupBy(*STREET_KEY, "precinct", "cross_street").count()
        ),
        lambda: SegmentMatcher(normalize_segment_names(segments)),
    )
    known_names = known_streets.selectExpr(
        "truth AS street", "borocode", "street AS spelling"
    ).groupBy(STREET_KEY)
    known_names = known_names.agg(F.max("spelling").alias("linked_street"))

    selected = materialize_as_parquet(
        _select_unknown_and_sample_known(
            officer_tickets, known_streets, usage, lessons_per_street
        )
    )
    unmatched = selected.filter("truth IS NULL")
    labelled = _build_training_mentions(selected.filter("truth IS NOT NULL"))
    is_holdout = F.pmod(F.xxhash64("borocode", "truth"), F.lit(_HOLDOUT_MODULUS)) == 0
    mentions, mention_metrics = checkpoint_with_metrics(
        labelled.unionByName(unmatched.select(labelled.columns)).distinct(),
        all=F.count_if(F.isnotnull("truth") & is_holdout),
    )
    written_names = mentions.select(_SPELLING_KEY).distinct()
    fuzzy_matches, prefix_matches, known_usage = run_concurrently(
        tickets.sparkSession,
        lambda: checkpoint(_find_fuzzy_matches(written_names, known_names)),
        lambda: checkpoint(_find_prefix_matches(written_names, known_names)),
        lambda: checkpoint(_get_known_street_usage(usage, known_streets)),
    )
    candidates = _add_frequency_counts(
        _generate_candidates(mentions, fuzzy_matches, prefix_matches, known_usage),
        known_usage,
    ).filter(
        "by_spelling OR precinct != '' AND in_precinct > 0 OR cross_street != '' AND at_cross_street > 0"
    )
    located_candidates = matcher.locate(
        candidates.withColumn(
            "house_no", F.nullif(F.col("number"), F.lit(_MISSING_NUMBER))
        )
    )
    examples = checkpoint(
        located_candidates.select(
            *_MENTION_KEY,
            "truth",
            "street",
            F.array(_feature_columns()).alias("features"),
        )
    )

    match_probability = _train(examples.filter(F.isnotnull("truth") & ~is_holdout))
    is_correct = (F.col("confidence") >= min_confidence) & (
        F.col("street") == F.col("truth")
    )
    predictions, eval_metrics = checkpoint_with_metrics(
        _select_best_candidates(examples, match_probability),
        tests=F.count_if(is_holdout & is_correct),
    )
    accuracy = (
        (eval_metrics["tests"] or 0) / mention_metrics["all"]
        if mention_metrics["all"]
        else None
    )
    log.info("Street linker accuracy on held-out streets: %s", accuracy)

    links = predictions.filter(
        F.isnull("truth") & (F.col("confidence") >= min_confidence)
    ).join(known_names, STREET_KEY)
    linked = lookup_join(
        unmatched.withColumnRenamed("street", "as_written"),
        links.drop("truth"),
        _MENTION_KEY,
        "left",
    )
    located = matcher.locate(linked).withColumn("street", F.col("as_written"))
    return LinkingResult(
        located.select(
            *CLEAN_TICKET_COLUMNS, "linked_street", "confidence", "physicalid"
        ),
        accuracy,
    )


def _add_context_columns(tickets: DataFrame) -> DataFrame:
    officer_tickets = tickets.filter(
        ~is_camera(F.col("violation_precinct"), F.col("issuer_code"))
    )
    return officer_tickets.filter("street != ''").select(
        *CLEAN_TICKET_COLUMNS,
        null_to_empty("violation_precinct").alias("precinct"),
        street_key("intersecting_street").alias("cross_street"),
        F.coalesce("house_no", F.lit(_MISSING_NUMBER)).alias("number"),
    )


def _normalize_cross_street(df: DataFrame) -> DataFrame:
    name = F.col("cross_street")
    return df.withColumn(
        "cross_street", F.when(name == "", name).otherwise(tidy_name(name))
    )


def _select_unknown_and_sample_known(
    tickets: DataFrame,
    known_streets: DataFrame,
    usage: DataFrame,
    samples_per_street: int | None,
) -> DataFrame:
    """Return all tickets with an unknown street, plus a training sample per known street labelled with ``truth``."""
    totals = usage.groupBy(STREET_KEY).agg(F.sum("count").alias("total"))
    with_totals = lookup_join(
        tickets, known_streets.join(totals, STREET_KEY), STREET_KEY, "left"
    )
    hashed = with_totals.withColumn(
        "lot", F.xxhash64("summons_number", *_CONTEXT_COLUMNS)
    )
    selected = (
        hashed
        if samples_per_street is None
        else hashed.filter(
            F.isnull("truth") | (F.pmod("lot", "total") < samples_per_street)
        )
    )
    return _normalize_cross_street(selected).withColumn(
        "written", F.coalesce("truth", tidy_name("street"))
    )


def _build_training_mentions(sampled_tickets: DataFrame) -> DataFrame:
    """Build labelled mentions by randomly corrupting known street names, keeping the original in ``truth``."""
    with_edit_params = sampled_tickets.withColumns(
        {
            "at": F.expr("int(pmod(xxhash64(lot, 1), greatest(length(truth), 1))) + 1"),
            "letter": F.expr("char(ascii('a') + pmod(xxhash64(lot, 2), 26))"),
        }
    )
    prefix_sql = "left(truth, at - 1)"
    corruptions = [
        F.expr(f"concat({prefix_sql}, substring(truth, at + 1))"),
        F.expr(f"concat({prefix_sql}, letter, substring(truth, at + 1))"),
        F.expr(f"concat({prefix_sql}, letter, substring(truth, at))"),
        F.expr(
            f"concat({prefix_sql}, reverse(substring(truth, at, 2)), substring(truth, at + 2))"
        ),
        F.expr("left(truth, at)"),
        strip_last_word("truth"),
    ]
    corrupted_name = F.elt(
        F.expr(f"int(pmod(xxhash64(lot, 3), {len(corruptions)})) + 1"), *corruptions
    )
    mentions = evaluate_once(
        with_edit_params.drop("written"), written=tidy_name(corrupted_name)
    )
    return mentions.select(*_MENTION_KEY, "truth").filter("written != truth")


def _find_fuzzy_matches(written_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Pair each written name with the known streets within the maximum edit distance."""
    matches = edit_distance_join(
        written_names, "written", known_names, "street", ["borocode"], MAX_EDIT_DISTANCE
    )
    return matches.select(*_SPELLING_KEY, "street")


def _find_prefix_matches(written_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Match written names of any length to known streets by prefix, giving at most one row per street and prefix."""
    prefix_lengths = known_names.selectExpr(
        *STREET_KEY, "explode(sequence(0, length(street))) AS length"
    )
    prefix_hashes = evaluate_once(
        prefix_lengths, start=F.expr("xxhash64(left(street, length))")
    ).hint("merge")
    matches = written_names.withColumn("start", F.xxhash64("written")).join(
        prefix_hashes, ["start", "borocode"]
    )
    return matches.select(*_SPELLING_KEY, "street")


def _get_known_street_usage(usage: DataFrame, known_streets: DataFrame) -> DataFrame:
    return _normalize_cross_street(
        lookup_join(usage, known_streets, STREET_KEY).withColumn(
            "street", F.col("truth")
        )
    )


def _generate_candidates(
    mentions: DataFrame,
    fuzzy_matches: DataFrame,
    prefix_matches: DataFrame,
    known_usage: DataFrame,
) -> DataFrame:
    """Pair each mention with its candidate streets, flagging those that match on spelling alone as ``by_spelling``.

    The flag is set for fuzzy matches, names missing only their last word, and unique prefix matches. An ambiguous
    prefix match is a candidate only if the street appears on tickets with the same precinct or cross street.
    """
    unique_matches = (
        prefix_matches.groupBy(_SPELLING_KEY)
        .agg(F.expr("if(count(*) = 1, min(street), NULL) AS street"))
        .dropna()
    )
    spelling_matches = fuzzy_matches.union(unique_matches).union(
        prefix_matches.filter(strip_last_word("street") == F.col("written"))
    )
    candidates = lookup_join(
        mentions, spelling_matches.distinct(), _SPELLING_KEY
    ).withColumn("by_spelling", F.lit(True))
    for context_col in ("precinct", "cross_street"):
        cooccurrences = (
            known_usage.filter(F.col(context_col) != "")
            .select(*STREET_KEY, context_col)
            .distinct()
        )
        context_matches = lookup_join(
            mentions,
            lookup_join(cooccurrences, prefix_matches, STREET_KEY),
            [*_SPELLING_KEY, context_col],
        )
        candidates = candidates.unionByName(
            context_matches.withColumn("by_spelling", F.lit(False))
        )
    return candidates.groupBy(*_MENTION_KEY, "truth", "street").agg(
        F.max("by_spelling").alias("by_spelling")
    )


def _add_frequency_counts(candidates: DataFrame, known_usage: DataFrame) -> DataFrame:
    """Add a count of tickets on the candidate street for each grouping in `_FREQUENCY_KEYS`."""
    # Exclude a labelled example's own ticket to avoid label leakage: a real misspelling has no such ticket.
    self_count = F.col("street").eqNullSafe(F.col("truth")).cast("int")
    for count_col, context_cols in _FREQUENCY_KEYS.items():
        counts = prepare_lookup_side(
            known_usage.groupBy(*STREET_KEY, *context_cols).agg(
                F.sum("count").alias(count_col)
            )
        )
        candidates = candidates.join(
            counts, [*STREET_KEY, *context_cols], "left"
        ).withColumn(count_col, F.zeroifnull(count_col) - self_count)
    return candidates


def _feature_columns() -> list[Column]:
    written = F.col("written")
    street = F.col("street")
    is_prefix = street.startswith(written)
    edit_distance = F.when(is_prefix, 0).otherwise(
        F.levenshtein(written, street, MAX_EDIT_DISTANCE)
    )
    has_cross_street = F.col("cross_street") != ""
    has_number = F.col("number") != _MISSING_NUMBER

    def sort_chars(name: Column) -> Column:
        return F.sort_array(F.split(F.replace(name, F.lit(" ")), ""))

    spelling_features = [
        edit_distance,
        edit_distance / (F.length(street) + 1),
        is_prefix,
        F.when(is_prefix, F.length(written) / (F.length(street) + 1)).otherwise(0),
        F.col("by_spelling"),
        strip_last_word(street) == written,
        sort_chars(written) == sort_chars(street),
        extract_digits(written) == extract_digits(street),
    ]
    context_features = [
        F.log1p("overall"),
        F.col("in_precinct") / (F.col("overall") + 1),
        has_cross_street & (F.col("at_cross_street") > 0),
        has_cross_street & (F.col("at_cross_street") == 0),
        has_number & F.isnotnull("physicalid"),
        has_number & F.isnull("physicalid"),
    ]
    return [
        feature.cast("double") for feature in (*spelling_features, *context_features)
    ]


def _train(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as a native column expression."""
    labelled = examples.select(
        array_to_vector("features").alias("features"),
        F.expr("double(street = truth) AS label"),
    )
    if labelled.isEmpty():
        return F.lit(0.0)
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labelled)
    weights = model.coefficients.toArray().tolist()
    margin = sum(weight * F.col("features")[i] for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-margin - model.intercept))


def _select_best_candidates(
    examples: DataFrame, match_probability: Column
) -> DataFrame:
    """Select the most likely ``street`` for each mention. Other high-scoring candidates lower its ``confidence``."""
    scored = examples.withColumns(
        {"same": F.col("written") == F.col("street"), "score": match_probability}
    )
    return (
        scored.groupBy(*_MENTION_KEY, "truth")
        .agg(
            F.max(F.struct("same", "score", "street")).alias("best"),
            F.sum("score").alias("all"),
        )
        .selectExpr(
            *_MENTION_KEY,
            "truth",
            "best.street",
            "if(best.same, 1, best.score / greatest(all, 1)) AS confidence",
        )
    )


def street_name_linker(
    spark: SparkSession,
    data_dir: str,
    lessons_per_street: int | None = SAMPLES_PER_STREET,
) -> DataFrame:
    """Return every officer-issued ticket with an unknown street, along with the known street the model predicts.

    See `link_streets` for the output columns and for ``lessons_per_street``.
    """
    tickets = read_clean_tickets(spark, data_dir)
    segments = read_segments(spark, data_dir)
    return link_streets(tickets, segments, lessons_per_street=lessons_per_street).links
