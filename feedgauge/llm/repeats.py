"""Deduplicate lines, paragraphs and passages across a corpus using digests of their normalised text.

A unit's digest ignores case, the amount of whitespace and Unicode compatibility forms. Units are grouped by digest over
the whole corpus, the earliest occurrence of each is kept, and all others are removed at their original offsets.

A passage pasted into the middle of a line changes that line's digest, so line-level deduplication alone would miss it.
Word n-grams are therefore used as units too. They are selected by winnowing, which picks the minimum digest in each
window (Schleimer, Wilkerson and Aiken, 2003), so all copies of a long enough passage share a selected n-gram.

These n-grams are only seeds: a passage may extend beyond its outermost seed. When a duplicate seed has unmatched words
nearby, a second pass groups its occurrences, each with the digests of the seed extended word by word on that side.
A match therefore ends at the last word it shares with any earlier occurrence.

Hot digests are salted into bounded buckets (``share``). Only each bucket's earliest occurrence is compared globally.

Words are hashed to 64 bits, and lines and paragraphs from those hashes to 128. N-gram digests have 64 bits: among a
trillion n-grams, about one in twenty million is a false positive caused by a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from feedgauge.cluster import Spill, lookup_join, salt_hot_keys
from feedgauge.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    to_list_array,
    lengths_to_run_ids,
    mix64,
    split_text_batches,
)
from feedgauge.llm.tasks import Batches, map_batches
from feedgauge.llm.text import sanitize_text, row_key

LINE_BREAKS_BETWEEN = {"line": 1, "paragraph": 2}
WHITE_SPACE = " \t\n\v\f\r"

# Seed n-gram length as a fraction of the passage length.
RUN_SHARE = 0.7

# Bytes of text that a task hashes at a time.
HASH_BATCH_BYTES = 1 << 20

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# An occurrence covers the word range ``[first, stop)`` in the text identified by ``key``.
_OCCURRENCE_SCHEMA = "key struct<doc_id: long, text_hash: long>, rank double, first int, stop int, ends_text boolean"


@dataclass(frozen=True)
class DedupConfig:
    """Units to deduplicate: lines or paragraphs with at least ``min_words``, and passages of ``passage_words``.

    By default every non-blank line is included, because boilerplate such as menus and footers is mostly short.
    A duplicate passage of at least ``passage_words`` is detected at any position and removed in full. So is one of at
    least 70% of that length if its copies happen to share a seed. In periodic text, the first occurrence of a seed is
    kept even though its duplicates overlap it. ``passage_words=None`` deduplicates only whole lines or paragraphs.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 1
    passage_words: int | None = 50

    @property
    def seed_words(self) -> int:
        return math.ceil(RUN_SHARE * (self.passage_words or 0))

    @property
    def reach(self) -> int:
        """Maximum words a passage can extend past its outermost seed. Any longer and it would contain another seed."""
        return (self.passage_words or 0) - self.seed_words


def _find_unit_bounds(
    words: Words, units: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word index of each line or paragraph."""
    newlines_before = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    bounds = np.union1d(
        np.flatnonzero(np.diff(newlines_before) >= LINE_BREAKS_BETWEEN[units.kind]) + 1,
        words.offsets,
    )
    has_min_words = np.diff(bounds) >= units.min_words
    return bounds[:-1][has_min_words], bounds[1:][has_min_words]


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _chain_digests(digests: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """Mix ``following`` into ``digests``. Unlike a polynomial hash, this has no word pattern that cancels out."""
    return mix64(digests * np.uint64(GOLDEN_GAMMA) + following)


class _HashedTexts:
    """Hashes of the normalised words in a batch of texts. Positions are word indices into the whole batch."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._places = batch.select(["key", "rank"])
        self.words = Words(batch["text"])
        self.hashes = hash_strings(
            pc.utf8_lower(pc.utf8_normalize(self.words.vocabulary, "NFKD"))
        )[self.words.codes]
        self.text_of = lengths_to_run_ids(self.words.counts)

    def whole_units(self, units: DedupConfig) -> tuple[np.ndarray, ...]:
        """Return the start and stop of each line or paragraph, and the two 64-bit halves of its digest."""
        starts, stops = _find_unit_bounds(self.words, units)
        unit_hashes = (
            self.hashes[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, unit_hashes)), np.uint64
        )
        return starts, stops, digest_halves[::2], digest_halves[1::2]

    def seeds(self, units: DedupConfig) -> tuple[np.ndarray, ...]:
        """Return the start, stop and digest of each n-gram with the minimum digest in a ``passage_words`` window."""
        if not units.passage_words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ngram_size = units.seed_words
        width = units.reach + 1
        starts = np.flatnonzero(
            np.arange(len(self.hashes)) + ngram_size
            <= self.words.offsets[1:][self.text_of]
        )
        padded = np.full(
            len(self.hashes) + 2 * width, np.iinfo(np.uint64).max, np.uint64
        )
        padded[starts + width - 1] = digests = _sliding_reduce(
            _chain_digests, self.hashes, ngram_size
        )[starts]
        is_minimum = (
            digests
            == _sliding_reduce(
                np.maximum, _sliding_reduce(np.minimum, padded, width), width
            )[starts]
        )
        return starts[is_minimum], starts[is_minimum] + ngram_size, digests[is_minimum]

    def compare_within(
        self, starts: np.ndarray, stops: np.ndarray, digests: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index of each digest's first occurrence per text, and whether it recurs in that text.

        The third array holds the starts and stops of the duplicate spans.
        """
        order = np.lexsort((starts, digests))
        starts = starts[order]
        stops = stops[order]
        digests = digests[order]
        is_first = (digests != np.roll(digests, 1)) | (
            np.diff(self.text_of[starts], prepend=-1) != 0
        )
        original_indices = (np.cumsum(is_first) - 1)[~is_first]
        # In periodic text a duplicate overlaps its first occurrence, which must be kept.
        duplicate_spans = np.stack(
            (
                np.maximum(starts[~is_first], stops[is_first][original_indices]),
                stops[~is_first],
            )
        )
        by_position = np.argsort(starts[is_first])
        recurs = np.bincount(original_indices, minlength=is_first.sum()) > 0
        return order[is_first][by_position], recurs[by_position], duplicate_spans

    def rows(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        duplicate_spans: np.ndarray,
        **extra_columns: pa.Array,
    ) -> Batches:
        """Yield occurrences with ``extra_columns``, then merged within-text duplicates with those columns null."""
        yield self._rows(starts, stops, extra_columns)
        starts, stops = np.sort(duplicate_spans)
        is_span_start = (starts > np.roll(stops, 1)) | (
            np.diff(self.text_of[starts], prepend=-1) != 0
        )
        null_columns = {
            name: pa.nulls(is_span_start.sum(), values.type)
            for name, values in extra_columns.items()
        }
        yield self._rows(
            starts[is_span_start], stops[np.roll(is_span_start, -1)], null_columns
        )

    def _rows(
        self, starts: np.ndarray, stops: np.ndarray, extra_columns: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        text_indices = self.text_of[starts]
        offsets = self.words.offsets
        span = {
            name: (pos - offsets[text_indices]).astype(np.int32)
            for name, pos in (("first", starts), ("stop", stops))
        }
        doc_columns = {
            name: self._places[name].take(text_indices)
            for name in self._places.column_names
        }
        return pa.record_batch(
            doc_columns
            | span
            | {"ends_text": stops == offsets[text_indices + 1]}
            | extra_columns
        )


def _hash_units(batches: Batches, units: DedupConfig) -> Batches:
    """Hash each text's lines and seeds. ``check`` is the second half of a line's digest, and null for seeds."""
    for batch in split_text_batches(batches, HASH_BATCH_BYTES):
        texts = _HashedTexts(batch)
        *lines, checks = texts.whole_units(units)
        starts, stops, digests = map(np.concatenate, zip(lines, texts.seeds(units)))
        checks = pa.concat_arrays(
            [
                pa.array(checks.view(np.int64)),
                pa.nulls(len(starts) - len(checks), pa.int64()),
            ]
        )
        unique, recurs, duplicate_spans = texts.compare_within(starts, stops, digests)
        columns = {
            "digest": pa.array(digests[unique].view(np.int64)),
            "check": checks.take(unique),
            "recurs": pa.array(recurs),
        }
        yield from texts.rows(starts[unique], stops[unique], duplicate_spans, **columns)


def _extend_seeds(
    texts: _HashedTexts, seeds: list[np.ndarray], limits: np.ndarray, side: int
) -> Batches:
    """Extend seeds left (-1) or right (1) by up to ``limits`` words, storing each step's digest in ``longer``."""
    starts, stops, digests = seeds
    chained = digests = _chain_digests(digests, side + 1)
    extended = np.zeros((len(starts), limits.max()), np.uint64)
    duplicate_spans = []
    for step in range(1, limits.max() + 1):
        span = np.stack((starts + min(side * step, 0), stops + max(side * step, 0)))
        in_bounds = limits >= step
        next_hashes = texts.hashes.take(
            span[0] if side < 0 else span[1] - 1, mode="clip"
        )
        extended[:, step - 1] = chained = _chain_digests(chained, next_hashes)
        duplicate_spans.append(
            texts.compare_within(*span[:, in_bounds], chained[in_bounds])[-1]
        )
    unique = texts.compare_within(
        starts, stops, extended[np.arange(len(limits)), limits - 1]
    )[0]
    columns = {
        "digest": pa.array(digests[unique].view(np.int64)),
        "side": pa.array(np.full(len(unique), side, np.int32)),
        "longer": to_list_array(
            extended[unique][np.arange(limits.max()) < limits[unique, None]].view(
                np.int64
            ),
            limits[unique],
        ),
    }
    return texts.rows(
        starts[unique],
        stops[unique],
        np.concatenate(duplicate_spans, axis=1),
        **columns,
    )


def _hash_extensions(batches: Batches, units: DedupConfig) -> Batches:
    """Yield extension digests for each occurrence of a text's ``seeds``, one row per requested ``side``."""
    for batch in split_text_batches(batches, HASH_BATCH_BYTES):
        texts, requested = _HashedTexts(batch), batch["seeds"].flatten()
        starts, stops, digests = seeds = texts.seeds(units)
        text_starts, text_stops = (
            texts.words.offsets[texts.text_of[starts] + shift] for shift in (0, 1)
        )
        for side, limits in ((-1, starts - text_starts), (1, text_stops - stops)):
            side_digests = requested.field("digest").to_numpy()[
                requested.field("side").to_numpy() == side
            ]
            if (mask := np.isin(digests, side_digests) & (limits > 0)).any():
                yield from _extend_seeds(
                    texts,
                    [array[mask] for array in seeds],
                    limits[mask].clip(0, units.reach),
                    side,
                )


def _rank_window(*partition_cols: Column | str) -> WindowSpec:
    return Window.partitionBy("digest", *partition_cols).orderBy(
        "rank", asc_nulls_last("key.doc_id"), "key.text_hash"
    )


def _has_earlier_text(*partition_cols: Column | str) -> Column:
    return F.rank().over(_rank_window(*partition_cols)) > 1


def _partition_by_digest(hashed: Spill) -> DataFrame:
    return salt_hot_keys(
        hashed.rows.where(col("digest").isNotNull()),
        hashed.count,
        "digest",
        spread_by="key",
    )


def _resolve_global_repeats(ranked: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return all duplicates in the corpus, given occurrences already flagged within their salt bucket."""
    is_first_in_bucket = col("share").isNotNull() & ~col("is_repeat")
    cross_bucket = ranked.where(is_first_in_bucket).withColumn(
        "is_repeat", _has_earlier_text("check")
    )
    within_text = hashed.where(col("digest").isNull())
    return (
        ranked.union(cross_bucket)
        .where("is_repeat")
        .unionByName(within_text, allowMissingColumns=True)
    )


def _find_candidate_duplicates(hashed: Spill) -> DataFrame:
    """Return occurrences of units that are, or may be, duplicated. This filters out nearly all units."""
    flags = {
        "is_repeat": _has_earlier_text("share", "check"),
        "has_repeat": lead("first").over(_rank_window("share", "check")).isNotNull(),
    }
    return (
        _partition_by_digest(hashed)
        .withColumns(flags)
        .where("is_repeat OR has_repeat OR recurs OR share IS NOT NULL")
    )


def _find_longest_matches(hashed: Spill) -> DataFrame:
    """Count how many ``more`` words each seed shares with an earlier one. Salted seeds also keep unmatched lengths."""
    is_full_match = _has_earlier_text("share", element_at("longer", -1))
    max_extension = size("longer")
    return (
        _partition_by_digest(hashed)
        .withColumn("more", when(is_full_match, max_extension).otherwise(1))
        .withColumn("more", explode(sequence("more", max_extension)))
        .withColumn("check", element_at("longer", col("more")))
        .withColumn("is_repeat", _has_earlier_text("share", "check"))
        .where("is_repeat OR share IS NOT NULL")
        .withColumn("check", when(~col("is_repeat"), col("check")))
        .groupBy(
            "digest",
            "share",
            "check",
            "is_repeat",
            "key",
            "rank",
            "first",
            "stop",
            "side",
        )
        .agg(F.max("more").alias("more"))
    )


def _is_seed() -> Column:
    return col("digest").isNotNull() & col("check").isNull()


def _merge_adjacent_repeats(duplicates: DataFrame, units: DedupConfig) -> DataFrame:
    """Merge adjacent or overlapping duplicates, listing the seeds that may extend ``before`` or ``after`` each span."""
    window = Window.partitionBy("key").orderBy("first")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("first") > coalesce(prev_max_stop, lit(-1)), col("first"))
    seed = when(_is_seed(), struct("digest", "first", "stop"))
    merged_spans = (
        duplicates.select(
            "key",
            F.max(span_start).over(window).alias("first"),
            "stop",
            "ends_text",
            seed.alias("seed"),
        )
        .groupBy("key", "first")
        .agg(
            F.max("stop").alias("stop"),
            F.max("ends_text").alias("ends_text"),
            collect_set("seed").alias("seeds"),
        )
    )
    before = F.filter(
        "seeds",
        lambda s: (col("first") > 0) & (s["first"] - units.reach < col("first")),
    )
    after = F.filter(
        "seeds", lambda s: ~col("ends_text") & (s["stop"] + units.reach > col("stop"))
    )
    return merged_spans.select(
        "key",
        "first",
        "stop",
        before["digest"].alias("before"),
        after["digest"].alias("after"),
    )


def _find_extendable_seeds(candidates: DataFrame, merged_spans: DataFrame) -> Spill:
    """For each ``key``, return the ``seeds`` whose match may extend in that text or another, and on which side.

    Within-text duplicates carry no digest, so a seed that recurs within a text is extended on both sides.
    """
    recurring = candidates.where(col("recurs") & _is_seed())
    extendable = Spill(
        recurring.select("digest", explode(lit([-1, 1])).alias("side"))
        .union(merged_spans.select(explode("before"), lit(-1)))
        .union(merged_spans.select(explode("after"), lit(1)))
        .distinct()
    )
    seeds = candidates.where(_is_seed()).select("key", "digest")
    matched_seeds = lookup_join(
        seeds, extendable.rows, extendable.count, "digest", spread_by="key"
    )
    seeds_by_key = Spill(
        matched_seeds.groupBy("key").agg(
            collect_set(struct("digest", "side")).alias("seeds")
        )
    )
    extendable.discard()
    return seeds_by_key


def _match_extensions(
    texts: DataFrame, seeds_by_key: DataFrame, units: DedupConfig
) -> Spill:
    """Return the spans of each text's requested seeds, extended to their longest match."""
    schema = f"{_OCCURRENCE_SCHEMA}, digest long, side int, longer array<long>"
    hashed = Spill(
        map_batches(
            texts.join(seeds_by_key.hint("merge"), "key"),
            _hash_extensions,
            schema,
            units=units,
        )
    )
    matches = Spill(_find_longest_matches(hashed))
    shift = col("side") * col("more")
    span = {
        "first": col("first") + least(shift, lit(0)),
        "stop": col("stop") + greatest(shift, lit(0)),
    }
    extended_spans = Spill(
        _resolve_global_repeats(matches.rows, hashed.rows)
        .withColumns(span)
        .select("key", *span)
    )
    hashed.discard()
    matches.discard()
    return extended_spans


def _merge_spans(text: str, spans: list[dict]) -> list[dict]:
    """Merge sorted spans separated only by whitespace, extending each over the weaker of its adjacent separators."""
    merged = spans[:1]
    for span in spans[1:]:
        if text[merged[-1]["end"] : span["start"]].strip(WHITE_SPACE):
            merged.append(span)
        else:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
    for span in merged:
        left, right = span["start"], span["end"]
        while left > 0 and text[left - 1] in WHITE_SPACE:
            left -= 1
        while right < len(text) and text[right] in WHITE_SPACE:
            right += 1
        more_newlines_after = text.count("\n", span["end"], right) > text.count(
            "\n", left, span["start"]
        )
        span |= (
            {"start": left}
            if left > 0 and (right == len(text) or more_newlines_after)
            else {"end": right}
        )
    return merged


def _to_char_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Convert each text's spans from word indices to code point offsets."""
    words = Words(texts)
    flat_spans = spans.flatten()
    counts = pc.list_value_length(spans).to_numpy()
    text_indices = lengths_to_run_ids(counts)
    starts, stops = (
        flat_spans.field(name).to_numpy() + words.offsets[text_indices]
        for name in ("first", "stop")
    )
    bounds = [
        words.characters_before(offsets, text_indices)
        for offsets in (words.starts[starts], words.ends[stops - 1])
    ]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), counts)


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        has_spans, cleaned_texts, removed_spans = (
            batch["spans"].is_valid(),
            [],
            [[] for _ in range(len(batch))],
        )
        char_spans = _to_char_spans(
            batch["text"].filter(has_spans), batch["spans"].filter(has_spans)
        )
        for i, spans in zip(pc.indices_nonzero(has_spans).to_pylist(), char_spans):
            text = batch["text"][i].as_py()
            removed_spans[i] = _merge_spans(text, spans.as_py())
            bounds = [
                0,
                *(
                    bound
                    for span in removed_spans[i]
                    for bound in (span["start"], span["end"])
                ),
                len(text),
            ]
            cleaned_texts.append(
                "".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        texts = pc.replace_with_mask(
            batch["text"], has_spans, pa.array(cleaned_texts, batch["text"].type)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts,
                "removed_chars": pc.subtract(
                    pc.utf8_length(batch["text"]), pc.utf8_length(texts)
                ).cast(pa.int64()),
                "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
            }
        )


def remove_repeats(
    docs: DataFrame, units: DedupConfig = DedupConfig(), rank: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, number of ``removed_chars`` and ``removed_spans``.

    A span is a zero-based code point range ``[start, end)`` in the original text. Documents are ordered by the numeric
    ``rank``, if given, and then by id, with nulls last. Occurrences within a document are ordered by position.

    Null and fully duplicated texts become empty strings. A very long text is processed whole, in its own batch.
    Rows with the same id and text count as one document and get the same result; ties on rank and id are broken by
    text hash. Other columns are ignored, and empty input produces empty output.
    """
    rank_col = coalesce(lit(rank).cast("double"), lit(math.inf)).alias("rank")
    texts = docs.select(
        row_key().alias("key"), rank_col, sanitize_text("text").alias("text")
    )
    schema = f"{_OCCURRENCE_SCHEMA}, digest long, check long, recurs boolean"
    hashed = Spill(map_batches(texts, _hash_units, schema, units=units))
    candidates = Spill(_find_candidate_duplicates(hashed))
    span_spills = [
        Spill(
            _merge_adjacent_repeats(
                _resolve_global_repeats(candidates.rows, hashed.rows), units
            )
        )
    ]
    hashed.discard()
    if units.reach:
        seeds_by_key = _find_extendable_seeds(candidates.rows, span_spills[0].rows)
        span_spills.append(_match_extensions(texts, seeds_by_key.rows, units))
        seeds_by_key.discard()

    duplicates = reduce(
        DataFrame.union,
        (spill.rows.select("key", "first", "stop") for spill in span_spills),
    )
    spans = Spill(
        duplicates.groupBy("key").agg(
            sort_array(collect_set(struct("first", "stop"))).alias("spans")
        )
    )
    for spill in (candidates, *span_spills):
        spill.discard()
    texts_with_spans = texts.join(spans.rows.hint("merge"), "key", "left").select(
        "key.doc_id", "text", "spans"
    )
    schema = "doc_id long, text string, removed_chars long, removed_spans array<struct<start: long, end: long>>"
    return map_batches(texts_with_spans, _remove_spans, schema)
