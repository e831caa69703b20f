"""PII detector training, detection and redaction. Each scans the corpus once and shuffles no text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    pmod,
    xxhash64,
)

from postmill.intermediate import materialized
from postmill.llm.pii.labelers import LABELERS, extract_mention, get_labeler_votes
from postmill.llm.pii.models import (
    LabelModel,
    SpanClassifier,
    extract_features,
    fit_classifier,
    fit_label_model,
)
from postmill.llm.pii.patterns import (
    ANY_TRIGGER_PATTERN,
    KINDS,
    find_base_spans,
    find_candidate_spans,
    sort_spans,
)
from postmill.llm.rows import sanitize_text, unpack_rows, row_struct
from postmill.llm.words import sizes_to_bounds, slice_batches, slices_by_size

_VOTES_SCHEMA = "kind int, votes array<int>, features array<int>"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, is_base: boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)

DetectedSpan = tuple[str, int, int, bool]


@dataclass(frozen=True)
class Detector:
    """Detects rule-based base spans and candidates the classifier scores above ``threshold``."""

    labels: LabelModel
    classifier: SpanClassifier
    threshold: float = 0.5

    def spans(self, texts: pa.Array) -> list[list[DetectedSpan]]:
        """Return the sorted (kind, start, end, is_base) spans for each text."""
        spans_by_text: list[list[DetectedSpan]] = [[] for _ in range(len(texts))]
        for chunk in slices_by_size(texts):
            for text_index, offset, line in _candidate_lines(texts[chunk]):
                spans_by_text[chunk.start + text_index] += self._spans_in_line(
                    line, offset
                )
        return spans_by_text

    def _spans_in_line(self, line: str, offset: int) -> list[DetectedSpan]:
        """Select all base spans, then candidates by descending score unless already covered."""
        base_spans = set(find_base_spans(line))
        scores = {}
        for span in find_candidate_spans(line):
            mention = extract_mention(line, span)
            scores[span] = self.classifier.probability(
                extract_features(mention, get_labeler_votes(mention))
            )
        positives = [span for span, score in scores.items() if score > self.threshold]

        selected = set(base_spans)
        is_covered = np.zeros(len(line), bool)
        for span in [*base_spans, *sorted(positives, key=scores.get, reverse=True)]:
            if not is_covered[span.start : span.end].all():
                is_covered[span.start : span.end] = True
                selected.add(span)
        return [
            (span.kind, offset + span.start, offset + span.end, span in base_spans)
            for span in sort_spans(selected)
        ]


def train_detector(documents: DataFrame, examples_per_pattern: int = 500) -> Detector:
    """Train a detector on the unlabelled ``text`` column of a corpus.

    Labeler reliabilities are estimated from the votes on all candidates, aggregated by pattern (a
    kind and its votes). The rules allow only a few hundred patterns. The classifier is fitted on a
    hash sample of about ``examples_per_pattern`` distinct examples per pattern, excluding those on
    which all labelers abstain. With no candidates in the corpus, the detector finds only base spans.
    """
    votes = documents.select(sanitize_text()).mapInArrow(_apply_labelers, _VOTES_SCHEMA)
    examples = materialized(votes.groupBy("kind", "votes", "features").count())
    patterns = materialized(
        examples.groupBy("kind", "votes").agg(
            F.sum("count").alias("n_candidates"), count("*").alias("n_examples")
        )
    )
    pattern_rows = sorted(patterns.collect())
    counts = np.array([row.n_candidates for row in pattern_rows], float)
    label_model = fit_label_model(*_kinds_and_votes(pattern_rows), counts)

    is_sampled = pmod(xxhash64("features"), col("n_examples")) < examples_per_pattern
    sample = examples.join(broadcast(patterns), ["kind", "votes"]).where(is_sampled)
    training_rows = sorted(
        sample.where(exists("votes", lambda vote: vote != 0)).collect()
    )
    targets = label_model.probabilities(*_kinds_and_votes(training_rows))
    return Detector(
        label_model, fit_classifier([row.features for row in training_rows], targets)
    )


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, is_base), sorted by start, then kind.

    Offsets are in code points. Base spans (see ``patterns.find_base_spans``) are always included,
    regardless of training. A null or empty text has no spans, and long texts are never truncated.
    All rows are preserved, including duplicates, and other columns pass through.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(detector.spans(texts), pa.list_(_SPAN_TYPE))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of its result.
    spans_col = detect_spans.asNondeterministic()(sanitize_text()).alias("spans")
    return unpack_rows(documents.select(row_struct(), spans_col), spans=col("spans"))


def redact_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. Nulls and texts without spans are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, detector.spans(texts))
        redacted = [
            _redact(text.as_py(), spans) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(redacted, pa.string())

    text = coalesce(redact_texts(sanitize_text("row.text")), "row.text")
    return unpack_rows(documents.select(row_struct()), text=text)


def _redact(text: str, spans: list[DetectedSpan]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Return (text index, offset, line) for lines matching a trigger. Spans never cross lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, ANY_TRIGGER_PATTERN)
    ).to_numpy()
    text_indices = line_lists.value_parent_indices().to_numpy()[line_indices]
    starts = sizes_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[line_indices] - starts[line_lists.offsets.to_numpy()[text_indices]]
    return zip(
        text_indices.tolist(), offsets.tolist(), lines.take(line_indices).to_pylist()
    )


def _apply_labelers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    int_list_type = pa.list_(pa.int32())
    row_type = pa.struct(
        {"kind": pa.int32(), "votes": int_list_type, "features": int_list_type}
    )
    for batch in slice_batches(batches):
        rows = []
        for _, _, line in _candidate_lines(batch["text"]):
            for span in find_candidate_spans(line):
                mention = extract_mention(line, span)
                votes = get_labeler_votes(mention)
                rows.append(
                    (KINDS.index(span.kind), votes, extract_features(mention, votes))
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _kinds_and_votes(rows: list) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in rows], np.int64).reshape(-1, len(LABELERS))
    return np.array([row.kind for row in rows], np.int64), votes
