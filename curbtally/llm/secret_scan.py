"""Detect credentials in text using fixed rules, plus a character-level network for formats the rules do not cover."""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbtally.llm.char_network import CharNetwork, Finding
from curbtally.llm.secret_rules import (
    Span,
    find_candidate_spans,
    find_rule_spans,
    prefilter_texts,
)
from curbtally.llm.tables import readable
from curbtally.llm.tasks import vectorised
from curbtally.llm.training import Calibration
from curbtally.operators.groups import top_per_group

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SecretScanner:
    """Reports all rule matches, plus any other candidate whose probability is at least ``threshold``."""

    network: CharNetwork
    calibration: Calibration
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        *,
        recall: float = 0.98,
        max_per_label: int = 5000,
        max_length: int = 1000,
    ) -> SecretScanner:
        """Train on rows of ``before``, ``candidate``, ``after`` and ``label`` (1 for a secret, otherwise 0).

        Uses at most ``max_per_label`` distinct findings per label, with the same limit applied separately to synthetic
        findings flagged by the optional ``made_up`` column. Rows with no candidate, no label or more than
        ``max_length`` characters are dropped.

        A quarter of the sample is held out to calibrate the network and select the threshold: 0.5, or lower if needed
        to reach the target ``recall`` when scanning the holdout texts. A secret not covered by any rule or candidate
        counts as a false negative, and a warning is issued if this makes ``recall`` unattainable. If the holdout set
        does not contain both labels, the scanner falls back to rules only.
        """
        is_synthetic = (
            F.col("made_up").try_cast("boolean")
            if "made_up" in findings.columns
            else F.lit(False)
        )
        text_cols = (readable(name).alias(name) for name in Finding._fields)
        valid_df = findings.select(
            *text_cols, "label", is_synthetic.eqNullSafe(True).alias("made_up")
        )
        valid_df = valid_df.filter("candidate != '' AND label IN (0, 1)")
        valid_df = valid_df.filter(F.length(F.concat(*Finding._fields)) <= max_length)
        sample = top_per_group(
            valid_df.distinct(),
            ["label", "made_up"],
            [F.xxhash64(*Finding._fields)],
            max_per_label,
        )
        rows = sorted(sample.collect())
        train, train_labels = _to_findings_and_labels(
            [row for row in rows if row.place % _HOLDOUT_MODULUS]
        )
        holdout, holdout_labels = _to_findings_and_labels(
            [row for row in rows if not row.place % _HOLDOUT_MODULUS]
        )
        if len(set(holdout_labels)) < 2:
            return cls(
                CharNetwork.fit([], train_labels, steps=0), Calibration(0, 0), math.inf
            )
        network = CharNetwork.fit(train, train_labels)
        logits = network.logits(holdout)
        calibration = Calibration.fit(logits, holdout_labels)
        secrets = (finding for finding, label in zip(holdout, holdout_labels) if label)
        max_thresholds = np.array(
            [
                _max_redaction_threshold(secret, network, calibration)
                for secret in secrets
            ]
        )
        threshold = np.quantile(max_thresholds, 1 - recall, method="lower")
        covered = max_thresholds >= 0
        if threshold < 0:
            warnings.warn(
                f"Rules and candidates cover only {covered.mean():.1%} of the secrets.",
                stacklevel=2,
            )
            threshold = max_thresholds[covered].min(initial=1)
        return cls(network, calibration, min(0.5, float(threshold)))

    def spans(
        self, text: Column | str = "text", *, whole_matches: bool = False
    ) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of each secret in the full text, sorted by start offset.

        Spans may overlap. Offsets are in code points and ``end`` is exclusive. Ties are ordered by kind: ``assign``,
        ``access``, ``hex``, then ``learned``. An assignment span covers only the value, or starts at the name if
        ``whole_matches`` is set. A null or empty text has no spans.
        """
        return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        return vectorised(
            lambda texts: pa.array(self.scan(texts, whole_matches), _SPANS_TYPE),
            return_type,
            readable(text),
        )

    def redact(
        self, text: Column | str = "text", placeholder: str = "[SECRET]"
    ) -> Column:
        """Replace each secret with ``placeholder``, merging overlaps. Nulls and texts without secrets are unchanged."""

        def redact_texts(texts: pa.Array) -> pa.Array:
            row_spans = self.scan(texts)
            redacted = [
                _redact_spans(texts[i].as_py(), spans, placeholder)
                for i, spans in enumerate(row_spans)
                if spans
            ]
            return pc.replace_with_mask(
                texts, pa.array(map(bool, row_spans)), pa.array(redacted, texts.type)
            )

        return vectorised(redact_texts, "string", F.make_valid_utf8(text))

    def scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return the spans for each text in a batch. All candidates are scored in a single call to the network."""
        row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
        candidates = []
        for index, text in prefilter_texts(texts):
            row_spans[index] = find_rule_spans(text, whole_matches)
            candidates += [
                (index, span, span.finding(text))
                for span in find_candidate_spans(text, row_spans[index])
            ]
        probabilities = self.calibration(
            self.network.logits([finding for _, _, finding in candidates])
        )
        for (index, span, _), probability in zip(candidates, probabilities):
            if probability >= self.threshold:
                row_spans[index].append(span)
        return [sorted(spans, key=lambda span: span.start) for spans in row_spans]


def _to_findings_and_labels(rows: list[Row]) -> tuple[list[Finding], np.ndarray]:
    return [Finding(row.before, row.candidate, row.after) for row in rows], np.array(
        [row.label for row in rows]
    )


def _max_redaction_threshold(
    secret: Finding, network: CharNetwork, calibration: Calibration
) -> float:
    """Return the highest threshold at which scanning the secret in context fully redacts it, or -1 if there is none."""
    text, start = "".join(secret), len(secret.before)
    rule_spans = find_rule_spans(text)
    char_scores = np.full(len(text), -1.0)
    candidates = find_candidate_spans(text, rule_spans)
    scored_candidates = zip(
        candidates,
        calibration(network.logits([span.finding(text) for span in candidates])),
    )
    for span, score in (*scored_candidates, *((span, 1) for span in rule_spans)):
        char_scores[span.start : span.end] = np.maximum(
            char_scores[span.start : span.end], score
        )
    return char_scores[start : start + len(secret.candidate)].min()


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], placeholder]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]
